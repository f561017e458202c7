"""Find secrets in texts: known forms of credentials, and strings that look randomly generated.

Known forms are found by their patterns. Any other long string of letters and digits is tested for
randomness within the encoding it seems to use (hexadecimal, one case of letters with digits, or mixed
case): a chi-squared test of even use of the alphabet, a test of runs above and below the alphabet's
middle, and one of the correlation of neighbours. Generated keys pass such tests; names, paths and
serial codes fail them. The tests' p-values are combined, and those of all candidates of similar length
are judged together by the Benjamini-Hochberg procedure, so that of the strings set aside as
structured at most a stated share are random after all, whatever their length.

Everything is a plan of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm.components import staged

#: Known forms: name, pattern, the group whose length counts, the least length, and a search that finds every text
#: with a match of that length (None: the pattern itself).
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, None),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    ("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)
#: Strings to test for randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Alphabets in the order in which they are tried: the first that holds all characters is taken.
ALPHABETS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"),
)
#: Share of random strings among those set aside, at most. A missed key costs more than a look at a harmless string.
FALSE_DISCOVERIES = 0.01
_NONE = "array<struct<start:int,kind:int,end:int,value:string>>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Matches of a pattern, leftmost first and without overlaps, with their spans in characters."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_NONE).alias("found"))

    def step(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + F.length(x["between"])
        end = begin + F.length(x["whole"])
        entry = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["part"].alias("value"))
        kept = F.when(F.length(x["part"]) >= least, F.array_append(so_far["found"], entry)).otherwise(so_far["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    zipped = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("between"), whole.alias("whole"), part.alias("part"))
    return F.aggregate(zipped, start, step, lambda x: x["found"])


def _spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 1, has: str | None = None) -> Column:
    """As _matches, but texts without the pattern (or a simpler one, ``has``) cost one search only."""
    return F.when(text.rlike(has or pattern), _matches(text, pattern, kind, group, least)).otherwise(F.array().cast(_NONE))


def _tail(z: Column) -> Column:
    """The chance that a standard normal variable is above z, to about a hundredth of its value."""
    upper = F.exp(-0.717 * F.abs(z) - 0.416 * z * z) / 2
    return F.when(z > 0, upper).otherwise(1 - upper)


def randomness(value: Column) -> Column:
    """The combined p-value of the tests that a string's characters are drawn evenly and independently."""
    def alphabet(v: Column) -> Column:
        chosen = F.lit(ALPHABETS[-1][1])
        for pattern, characters in reversed(ALPHABETS[:-1]):
            chosen = F.when(v.rlike(pattern), F.lit(characters)).otherwise(chosen)
        return F.struct(v.alias("value"), chosen.alias("alphabet"))

    scores = _let(_let(value, alphabet), lambda x: F.array(_evenness(x), *_independence(x)))
    # Fisher's combination of three p-values: chi-squared with six degrees of freedom.
    p = F.transform(scores, lambda z, i: F.when(i == 0, _tail(z)).otherwise(2 * _tail(F.abs(z))))
    logs = F.aggregate(p, F.lit(0.0), lambda s, q: s - F.log(F.greatest(F.least(q, F.lit(1.0)), F.lit(1e-300))))
    return _let(logs, lambda x: F.exp(-x) * (1 + x + x * x / 2))


def _evenness(x: Column) -> Column:
    """Chi-squared of the alphabet's use, brought to a normal variable by its cube root."""
    size, n = F.length(x["alphabet"]).cast("double"), F.length(x["value"]).cast("double")
    squares = F.aggregate(F.split(x["alphabet"], ""), F.lit(0.0), lambda s, c: s + F.pow(
        n - F.length(F.replace(x["value"], c, F.lit(""))), F.lit(2)))
    free = 2 / (9 * (size - 1))
    return (F.cbrt((squares * size / n - n) / (size - 1)) - (1 - free)) / F.sqrt(free)


def _independence(x: Column) -> tuple[Column, Column]:
    """Normal scores of the turns between the alphabet's halves and of the product of neighbours."""
    size, n = F.length(x["alphabet"]).cast("double"), F.length(x["value"]).cast("double")
    codes = F.transform(F.split(x["value"], ""), lambda c: F.instr(x["alphabet"], c) - (size + 1) / 2)
    start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("product"))
    sums = F.aggregate(codes, start, lambda s, c: F.struct(
        c.alias("last"), (s["turns"] + F.coalesce(((c > 0) != (s["last"] > 0)).cast("double"), F.lit(0.0))).alias("turns"),
        (s["product"] + F.coalesce(c * s["last"], F.lit(0.0))).alias("product")))
    return ((sums["turns"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2),
            sums["product"] / (F.sqrt(n - 1) * (size * size - 1) / 12))


def _length_class(value: Column) -> Column:
    return F.least(F.floor(F.log2(F.length(value)) * 2), F.lit(40)).cast("int")


def find_secrets(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every row's columns ``keep`` (default: all) and ``secrets``: an array of kind, start, end and value, by start.

    Kinds are those of FORMS and ``random``; start and end count characters, end exclusive. A random string
    is reported where no known form stands. Null and empty texts have an empty array. Other columns stay, but
    one called secrets is replaced.
    """
    columns = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c != "secrets"]
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = F.array_sort(F.concat(*[
        _spans(text, pattern, kind, group, least, has) for kind, (_, pattern, group, least, has) in enumerate(FORMS)]))
    random = F.filter(_spans(text, CANDIDATE, len(FORMS)), lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]"))
    found = docs.select(*columns, known.alias("_known"), random.alias("_random"))
    found = found.withColumn("_random", F.filter("_random", lambda x: ~F.exists(
        "_known", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))))
    found = staged(found.withColumn("_random", F.transform("_random", lambda x: F.struct(
        x["start"], x["kind"], x["end"], x["value"], randomness(x["value"]).alias("p")))), "secret-spans")
    limits = structured_limits(found.select(F.explode("_random").alias("x")).select("x.value", "x.p"))

    def kept(x: Column) -> Column:
        chosen = F.lit(-1.0)
        for length, most in limits.items():
            chosen = F.when(_length_class(x["value"]) == length, F.lit(most)).otherwise(chosen)
        return x["p"] > chosen

    names = F.array(*[F.lit(f[0]) for f in FORMS], F.lit("random"))
    spans = F.array_sort(F.concat("_known", F.transform(F.filter("_random", kept), lambda x: F.struct(
        x["start"], x["kind"], x["end"], x["value"]))))
    return found.select(*columns, F.transform(spans, lambda x: F.struct(
        F.get(names, x["kind"]).alias("kind"), x["start"], x["end"], x["value"])).alias("secrets"))


def structured_limits(candidates: DataFrame, share: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """Benjamini-Hochberg limits by length class: a candidate (value, p) with a p up to its limit is structured.

    The p-values are counted in fine steps of their logarithm, so the table stays small for any corpus. Classes
    without structured strings are left out.
    """
    step = F.least(F.floor(-F.log(F.greatest("p", F.lit(1e-300))) * 20), F.lit(14_000)).cast("int")
    counted = candidates.groupBy(_length_class(F.col("value")).alias("length"), step.alias("step")).count()
    window = Window.partitionBy("length")
    ranked = counted.select("length", F.exp(-F.col("step") / 20).alias("p"),
                            F.sum("count").over(window.orderBy(F.desc("step"))).alias("rank"),
                            F.sum("count").over(window).alias("total"))
    chosen = ranked.where(F.col("p") <= share * F.col("rank") / F.col("total")).groupBy("length").agg(F.max("p"))
    return {r[0]: r[1] for r in chosen.collect()}


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by a mark; ``secrets`` as find_secrets returns them."""
    def step(so_far: Column, x: Column) -> Column:
        clear = F.substring(text, so_far["at"] + 1, F.greatest(x["start"] - so_far["at"], F.lit(0)))
        new = F.struct(x["end"].alias("at"), F.concat(so_far["out"], clear, F.lit(mark)).alias("out"))
        longer = F.struct(F.greatest(x["end"], so_far["at"]).alias("at"), so_far["out"].alias("out"))
        return F.when(x["start"] >= so_far["at"], new).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(secrets, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)
