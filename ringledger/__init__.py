"""ringledger: a Spark-native loader and analytics toolkit for call-centre contact data.

The library loads delimited ticket deliveries incrementally into a type-2 fact table, archives XML
message streams with Structured Streaming, keeps document collections, synthesises reproducible
feeds, and answers the dashboard and data-quality questions asked of that warehouse. Everything is a
DataFrame transformation that Spark plans, partitions and shuffles; only one-row results and small
control tables ever reach the driver.
"""

__all__ = ["session", "schemas"]
