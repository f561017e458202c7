"""DataFrame -> DataFrame operators of the loaders, the warehouse and the reports."""
