"""Personal data in texts: strict forms, and candidates that boosted trees judge.

Four strict forms (email and IP addresses, card and phone numbers) are found
by pattern and checked.  Generators of high recall propose further spans,
which may overlap: long runs of letters and digits, values after a telling
name, national phone numbers and other grouped numbers.  Boosted trees score
each by its format and its context, and those above a calibrated threshold
are added, as are all in a certain form.  The trees are
fitted with Spark ML and then written out as column expressions, so everything
runs as plain expressions on each row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiroute.llm.groups import written
from wikiroute.sources.tables import read_table

# Each pattern matches what its plain form matches from left to right.  The looks behind and the
# possessive repeats only keep long texts from being tried again at every character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
# Whole chains of 16 to 19 digits with single spaces or hyphens between.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# The generators.  Runs of 12 or more letters, digits and joining marks, with a digit.
RUN = r"(?<![A-Za-z0-9/+_-])(?=[A-Za-z/+_-]*+[0-9])[A-Za-z0-9/+_-]{12,}+"
# A telling name, a sign of assignment and the value: all between quotes, or up to a space or separator.
NAME = r"(?:password|passwd|pwd|secret|token|api.?key)"
LEAD = rf"""(?i){NAME}["'\])]{{0,2}}\s{{0,3}}[:=]{{1,2}}>?\s{{0,3}}"""
NAMED = LEAD + r"""(?:"[^"\n]++"|'[^'\n]++'|["']?[^\s"'<>,;&]*[^\s"'<>,;&.:?)\]}])"""
# National phone numbers (three, three and four digits) and id numbers (three, two and four).
_APART = r"(?<![A-Za-z0-9_])(?<![0-9][.-])(?<!\+[0-9]{1,3}[\x20.-])"
FORM = r"(?=[0-9(])" + _APART + r"(?:(?:1[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![A-Za-z0-9_]|[.-][0-9])"
# Whole chains of two to seven groups of digits, such as phone numbers of other countries.
CHAIN = r"(?=[0-9(])" + _APART + r"(?<![0-9)][\x20/])(?<!\)-)(?:\([0-9]{1,5}\)\x20?+)?[0-9]++(?:[\x20/-][0-9]++){1,6}+(?![A-Za-z0-9_]|[\x20./:-][0-9])"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
BASE_KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,stop:int,text:string,before:string>>"
CONTEXT = 24

# What is certain enough to learn from: a name and a sign of assignment before a span of some length with a digit,
# any value joined to the name of a password, the prefix of access keys, and numbers in a fixed form or after their name.
ASSIGNED = rf"(?i){NAME}\W{{0,4}}[=:]\W{{0,3}}$"
JOINED = r"""(?i)(?:password|passwd|pwd)["']?[=:]["']?$"""
KEY_PREFIX = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$"
NUMBER_NAME = r"(?i)\b(?:phone|telephone|tel|mobile|fax|ssn|social security)(?: number| no)?\W{0,3}$"
# Numbers in groups are judged apart from other candidates.
GROUPED = r"^\(?[0-9]+[)\x20./-][0-9()\x20./-]+$"

# All candidates are fitted on, and weigh together as much as this many at most.
FIT_ROWS = 20_000
TREES, DEPTH = 8, 3
# Spans that are gathered at a time.
BLOCK = 256
# Share of the certain spans that the threshold keeps on the fitted rows, whatever else scores as high.
KEPT = 0.99


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    return _let(items, lambda xs: F.transform(F.sequence(F.lit(0), F.floor(F.size(xs) / BLOCK).cast("int")), lambda i: F.slice(xs, i * BLOCK + 1, BLOCK)))


def _scan(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The spans that ``step`` finds along an array, from states of ``at`` and ``found``.

    Adding to an array copies it, so the spans are gathered block by block.
    """
    def block(state: Column, xs: Column) -> Column:
        inner = F.aggregate(xs, F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("found")), step)
        return _let(inner, lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], F.array(s["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
    return F.flatten(F.aggregate(_blocks(items), start, block, lambda state: state["found"]))


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right, with code-point positions and the text before each."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    # Surplus gaps have no hit: the last one, and that of a text without matches.
    steps = F.filter(
        F.zip_with(hits, gaps, lambda hit, gap: F.struct(hit.alias("hit"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before"))),
        lambda x: x["hit"].isNotNull(),
    )

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.length(x["hit"])
        span = F.struct(begin.alias("start"), end.alias("stop"), x["hit"].alias("text"), x["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    return _scan(steps, step)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _found(text: Column, kind: str) -> Column:
    """The checked spans of one strict form, or the generators' candidates."""
    none = F.array().cast(SPANS)
    if kind == "email":
        return F.when(F.contains(text, F.lit("@")), _matches(text, EMAIL)).otherwise(none)
    if kind == "ip":
        spans = F.filter(_matches(text, IP), lambda x: x["text"].rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$"))
        return F.when(text.rlike(r"[0-9]\.[0-9]"), spans).otherwise(none)
    if kind == "card":
        return F.when(text.rlike("[0-9]"), F.filter(_matches(text, CARD), lambda x: F.call_function("luhn_check", _digits(x["text"])))).otherwise(none)
    if kind == "phone":
        return F.when(F.contains(text, F.lit("+")), F.filter(_matches(text, PHONE), lambda x: F.length(_digits(x["text"])).between(8, 15))).otherwise(none)
    chains = F.filter(_matches(text, CHAIN), lambda x: F.length(_digits(x["text"])).between(9, 15))
    return F.concat(
        F.when(text.rlike("[0-9]"), _matches(text, RUN)).otherwise(none),
        F.when(text.rlike(LEAD), F.transform(_matches(text, NAMED), _value)).otherwise(none),
        F.when(text.rlike(r"[0-9][.-][0-9]{4}"), _matches(text, FORM)).otherwise(none),
        F.when(text.rlike(r"[0-9)][\x20/-][0-9]"), chains).otherwise(none),
    )


def _value(span: Column) -> Column:
    """The value alone of a match of ``NAMED``, without its quotes."""
    lead = F.regexp_extract(span["text"], f"""^{LEAD}["']?""", 0)
    value = F.regexp_replace(F.substring(span["text"], F.length(lead) + 1, F.length(span["text"])), """["']$""", "")
    start = span["start"] + F.length(lead)
    return F.struct(start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("text"), F.right(F.concat(span["before"], lead), F.lit(CONTEXT)).alias("before"))


def _certain(span: Column) -> Column:
    text, before = span["text"], span["before"]
    secret = (before.rlike(ASSIGNED) & text.rlike("[0-9]") & (F.length(text) >= 6)) | before.rlike(JOINED) | text.rlike(KEY_PREFIX)
    return secret | text.rlike(f"^{FORM}$") | (text.rlike(GROUPED) & before.rlike(NUMBER_NAME))


def _outermost(spans: Column) -> Column:
    """Spans in order of their start, without those that lie within another."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["stop"] - a["stop"]))

    def step(state: Column, x: Column) -> Column:
        found = F.when(x["stop"] > state["at"], F.concat(state["found"], F.array(x))).otherwise(state["found"])
        return F.struct(F.greatest(state["at"], x["stop"]).alias("at"), found.alias("found"))

    return _scan(ordered, step)


def span_features(span: Column) -> list[Column]:
    """Format of a candidate and signs in the text before it, as numbers."""
    text, before = span["text"], span["before"]
    size = F.length(text)
    share = [F.length(F.regexp_replace(text, f"[^{kind}]", "")) / size for kind in ("0-9", "A-Z", "a-f0-9", "/+_-")]
    grouped = text.rlike(GROUPED)
    groups = F.when(grouped, F.length(F.regexp_replace(text, "[0-9]+", ""))).otherwise(0)
    signs = [before.rlike(r"""[=:]\s?["']?$"""), before.rlike(r"""["']$"""), F.length(F.regexp_extract(before, r"(\w*)\W*$", 1))]
    # Before grouped numbers these would only tell whether a name such as "tel:" stands there.
    signs = [F.when(grouped, 0.0).otherwise(x.cast("double")) for x in signs]
    return [size.cast("double"), *share, groups.cast("double"), text.rlike("^[0(]").cast("double"), *signs]


def _tree(node, features: list[Column]) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class SecretModel:
    """Boosted trees over candidate spans, and the scores from which grouped numbers (true) and others (false) are taken."""

    def __init__(self, trees: list, weights: list[float], thresholds: dict[bool, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, features: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, [_tree(t.rootNode(), features) * w for t, w in zip(self.trees, self.weights)])

    def takes(self, span: Column) -> Column:
        """Whether a span scores high enough; a sort without certain spans has no threshold, and none is taken."""
        least = [F.lit(self.thresholds.get(grouped, float("inf"))) for grouped in (True, False)]
        return self.score(span_features(span)) >= F.when(span["text"].rlike(GROUPED), least[0]).otherwise(least[1])


def candidates(docs: DataFrame, text_column: str = "text", rows: int = FIT_ROWS) -> DataFrame:
    """Features of every candidate, with its label and weight.

    Grouped numbers and others, certain and not, are four sorts; a common
    one is given less weight for each, so that it does not decide alone what
    the trees see: each sort weighs as much as a quarter of ``rows`` at most.
    """
    spans = docs.select(F.explode(_found(F.col(text_column), "secret")).alias("span"))
    features = [f.alias(f"f{i}") for i, f in enumerate(span_features(F.col("span")))]
    sort = [_certain(F.col("span")).cast("double").alias("label"), F.col("span.text").rlike(GROUPED).alias("grouped")]
    found = written(spans.select(*sort, *features), "secret_candidates")
    sizes = found.groupBy("label", "grouped").agg(F.count("*").alias("size"))
    return found.join(F.broadcast(sizes), ["label", "grouped"]).withColumn("weight", F.least(F.lit(1.0), F.lit(rows / 4) / F.col("size"))).drop("size")


def bins(rows: int) -> int:
    """How many bins the trees need to take their split points from all ``rows``.

    Spark looks for split points in about 10,000 rows, or in as many as the
    square of the bins if that is more.
    """
    return 32 if rows <= 10_000 else isqrt(rows) + 1


def fit(docs: DataFrame, text_column: str = "text", rows: int = FIT_ROWS) -> SecretModel | None:
    """Fit the trees on all candidates of ``docs``, which weigh as much as ``rows`` at most.

    Candidates in a certain form (such as those assigned to a telling name, or
    with the prefix of access keys) are the true ones.  The features leave names and
    prefixes out, so that the trees learn what such values look like.
    Without candidates of both sorts there is no model.
    """
    found = candidates(docs, text_column, rows)
    names = [c for c in found.columns if c not in ("label", "grouped", "weight")]
    table = VectorAssembler(inputCols=names, outputCol="features").transform(found).checkpoint()
    if table.select("label").distinct().count() < 2:
        return None
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=bins(table.count()), seed=1, weightCol="weight").fit(table)
    model = SecretModel(list(fitted._java_obj.trees()), list(fitted.treeWeights), {})
    score = model.score([F.col(c) for c in names])
    certain = table.where("label = 1").select("grouped", score.alias("score"))
    least = certain.groupBy("grouped").agg(F.expr(f"percentile_disc({1 - KEPT:.4f}) WITHIN GROUP (ORDER BY score)").alias("score"))
    model.thresholds = {r["grouped"]: r["score"] for r in least.collect()}
    return model


def find_personal_data(docs: DataFrame, model: SecretModel | None, text_column: str = "text") -> DataFrame:
    """Add ``found`` to documents: their texts' spans of each kind, as code-point positions.

    Returns ``document`` (a struct of all columns) and ``found``, a struct
    with an array of spans for each of ``email``, ``ip``, ``card``, ``phone``
    and ``secret``.  Spans of different kinds may overlap.  A null text
    counts as empty.  Every row gets one row, and extra columns may have any
    name.  ``secret`` has all that the generators and trees add to the strict
    forms, national phone and id numbers included.  Without a model only candidates in a certain form are secrets.
    """
    text = F.coalesce(F.col("document")[text_column], F.lit(""))
    kinds = [_found(text, kind).alias(kind) for kind in BASE_KINDS]
    secret = F.filter(_found(text, "secret"), lambda x: _certain(x) | model.takes(x) if model else _certain(x))
    return docs.select(F.struct(*docs.columns).alias("document")).select("document", F.struct(*kinds, _outermost(secret).alias("secret")).alias("found"))


def redacted(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    def marked(kind: str) -> Column:
        return F.transform(found[kind], lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"), F.lit(f"[{kind.upper()}]").alias("mark")))

    def step(state: Column, x: Column, part: Column, base: Column) -> Column:
        gap = F.substring(part, state["at"] - base + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        mark = F.when(x["start"] >= state["at"], x["mark"]).otherwise("")
        return F.struct(F.greatest(state["at"], x["stop"]).alias("at"), F.concat(state["done"], gap, mark).alias("done"))

    def block(state: Column, xs: Column) -> Column:
        # Finding a place in a string takes longer the further on it is: each block looks in its own part of the text.
        base = state["at"]
        part = F.substring(text, base + 1, F.greatest(F.coalesce(F.array_max(F.transform(xs, lambda x: x["stop"])), base) - base, F.lit(0)))
        inner = _let(part, lambda p: F.aggregate(xs, F.struct(base.alias("at"), F.lit("").alias("done")), lambda s, x: step(s, x, p, base)))
        return _let(inner, lambda s: F.struct(s["at"].alias("at"), F.concat(state["done"], F.array(s["done"])).alias("done")))

    spans = F.array_sort(F.concat(*map(marked, (*BASE_KINDS, "secret"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
    whole = F.aggregate(_blocks(spans), start, block, lambda s: F.concat(F.array_join(s["done"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.exists(F.array(*(F.size(found[k]) for k in (*BASE_KINDS, "secret"))), lambda n: n > 0), whole).otherwise(text)


def _listed(found: Column, kinds: tuple[str, ...]) -> Column:
    def named(kind: str) -> Column:
        return F.transform(found[kind], lambda x: F.concat_ws(":", F.lit(kind), x["start"].cast("string"), x["stop"].cast("string")))

    return F.array_join(F.concat(*map(named, kinds)), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each strict form it holds, a digest of those spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit(docs))
    counts = [F.size(F.col("found")[k]).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.sha2(_listed(F.col("found"), BASE_KINDS), 256).alias("base_sha256")
    return found.select("document.doc_id", *counts, base, _listed(F.col("found"), (*BASE_KINDS, "secret")).alias("spans"))
