"""Personal data in texts: exact formats plus spans that boosted trees select, all in Spark expressions.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their formats. Generators with high recall also propose key-like words, values
that follow an assignment and loose groups of digits; gradient-boosted trees
weigh their format and context, and a calibrated threshold selects from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.workspace import materialize

# Kinds with an exact format, in the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone")

# The look-behinds only skip starts inside a run whose own start has failed; they keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

# Phone numbers and ids in the usual national groups of digits.
NATIONAL = r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})"

# Spans proposed for the trees: words that look like keys, assigned values, loose digit groups.
PROPOSALS = {
    "key": r"(?:\G|(?<![A-Za-z0-9_/+=-]))[A-Za-z0-9_/+-]{16,}+",
    "value": r"""(?<=[=:] ?["']?)[A-Za-z0-9_/+-]{8,}+""",
    "digits": r"(?:\G|(?<![0-9]))\(?[0-9][0-9().-]{5,}[0-9]",
    "national": rf"(?<![0-9A-Za-z.-]){NATIONAL}(?![0-9A-Za-z]|[.-][0-9])",
}
ADDED = "secret"
ASSIGNED = "[=:] ?[\"']?$"
CONTEXT = 16  # characters looked at before a span
SECRET_WORDS = "(?i)(password|passwd|secret|token|api_?key|credential)"
PERSON_WORDS = r"(?i)\b(phone|tel|telephone|mobile|cell|fax|ssn|security|passport|national id|tax id)\b\.?( (number|no)\b\.?)?[ :#=]*$"
KEY_FORMAT = "^AKIA[0-9A-Z]{16}$"  # access keys of a large cloud provider

PRECISION = 0.98  # that the threshold keeps on the calibration spans
FEATURES = ("length", "digits", "capitals", "hex", "marks", "named", "assigned", "quoted")

SPAN = "struct<start:int,place:int,end:int,kind:string>"


def _matches(text: Column, pattern: str, kind: str, place: int) -> Column:
    """All leftmost matches as array<struct<start, place, end, kind, value>>, positions in code points."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), 0).alias("m"), F.split(text, pattern, -1).alias("g"))
    empty = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,value:string>>")

    def add(held: Column, pair: Column) -> Column:
        value, start = pair["m"], held["at"] + F.char_length(pair["g"])
        end = start + F.char_length(value)
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value")
        )
        return F.when(value.isNull(), held).otherwise(
            F.struct(end.alias("at"), F.concat(held["out"], F.array(span)).alias("out"))
        )

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("out")), add, lambda held: held["out"])


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check of payment card numbers."""
    mirrored = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(mirrored, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _valid(span: Column, kind: str) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.char_length(digits)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(size.between(12, 19), _luhn(digits)).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _checker(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(span, kind)


def exact_spans(text: Column) -> Column:
    """array<struct<start, place, end, kind>> of every span with an exact format, by start and then by kind."""
    nothing = F.array().cast(f"array<{SPAN}>")
    found = []
    for place, kind in enumerate(KINDS):
        hint = F.contains(text, F.lit(HINTS[kind])) if HINTS[kind] else F.lit(True)
        hint = hint if kind == "email" else hint & text.rlike("[0-9]")
        valid = F.filter(_matches(text, PATTERNS[kind], kind, place), _checker(kind))
        found.append(F.when(hint, F.transform(valid, lambda s: s.dropFields("value"))).otherwise(nothing))
    return F.array_sort(F.concat(*found))


def _proposed(text: Column) -> Column:
    """Spans for the trees with the characters around them."""
    empty = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,value:string,before:string>>")
    every = F.concat(*[_matches(text, pattern, kind, len(KINDS)) for kind, pattern in PROPOSALS.items()])
    start = lambda s: F.greatest(F.lit(0), s["start"] - CONTEXT)
    around = F.transform(every, lambda s: s.withField("before", F.substring(text, start(s) + 1, s["start"] - start(s))))
    some = F.filter(around, lambda s: s["value"].rlike("[0-9]") | (s["before"].rlike(SECRET_WORDS) & s["before"].rlike(ASSIGNED)))
    return F.when(text.rlike("[0-9]") | text.rlike(SECRET_WORDS), some).otherwise(empty)


def _features(spans: DataFrame) -> DataFrame:
    """One row per proposed span with its features and a label, null where format and context leave doubt.

    Groups of digits are told by national formats and by words before them, which are not among the features.
    """
    value, before = F.col("span.value"), F.col("span.before")
    size = F.char_length(value)
    share = lambda pattern: F.char_length(F.regexp_replace(value, pattern, "")) / size
    named, assigned = before.rlike(SECRET_WORDS), before.rlike(ASSIGNED)
    columns = {
        "length": size, "digits": share("[^0-9]"), "capitals": share("[^A-Z]"), "hex": share("[^0-9a-f]"),
        "marks": share("[A-Za-z0-9]"), "named": named, "assigned": assigned, "quoted": before.rlike("[\"']$"),
    }
    loose = value.rlike("^[0-9() .-]+$")
    inside = before.rlike("[A-Za-z0-9_/+]$")  # the digits are part of a longer word
    harmless = inside | value.rlike(r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]+\.[0-9]+)$") | (F.char_length(F.regexp_replace(value, "[^0-9]", "")) > 12)
    personal = value.rlike(f"^{NATIONAL}$") | before.rlike(PERSON_WORDS)
    certain = F.when(value.rlike(KEY_FORMAT) | (named & assigned), True).when(~loose | harmless, False).when(personal, True)
    rows = spans.withColumns({k: v.cast("double") for k, v in columns.items()}).withColumn("label", certain.cast("double"))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def _select(spans: DataFrame) -> DataFrame:
    """Proposed spans that the trees accept, with their probability."""
    rows = _features(spans)
    draw = F.pmod(F.xxhash64("span.value", "span.before"), F.lit(5)).alias("draw")
    known = rows.where("label IS NOT NULL").groupBy(*FEATURES, "label", draw).agg(F.count("*").cast("double").alias("spans"))
    fit = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(materialize(known))
    if fit.select("label").distinct().count() < 2:  # nothing to tell apart
        return rows.where("label = 1").select("text_key", "text_hash", "span", F.lit(1.0).alias("probability"))
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=3, featuresCol="features", labelCol="label", weightCol="spans")
    model = trees.fit(fit.where("draw > 0"))
    probability = vector_to_array("probability")[1]
    held = model.transform(fit.where("draw = 0")).select(F.floor(probability * 50).alias("step"), "label", "spans")
    steps = held.groupBy("step").agg(F.sum(F.col("label") * F.col("spans")), F.sum("spans")).orderBy(F.desc("step")).collect()
    threshold, right, total = 0.5, 0.0, 0
    for step, good, n in steps:
        right, total = right + good, total + n
        if right < PRECISION * total:
            break
        threshold = step / 50
    scored = model.transform(rows).withColumn("probability", F.when(F.col("label") == 1, 1.0).otherwise(probability))
    return scored.where(F.col("probability") >= max(threshold, 0.05)).select("text_key", "text_hash", "span", "probability")


def _found(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per row: doc_id, keys of the text, exact spans; per text with any: its added spans)."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.hash(text).alias("text_hash"), exact_spans(text).alias("exact"), _proposed(text).alias("proposed"))
    rows = materialize(rows)
    texts = rows.where("size(proposed) > 0").groupBy("text_key", "text_hash").agg(F.first("proposed").alias("proposed"), F.first("exact").alias("exact"))
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = F.filter("proposed", lambda s: ~F.exists("exact", lambda e: overlaps(s, e)))
    chosen = _select(texts.select("text_key", "text_hash", F.explode(free).alias("span")))
    rank = F.struct("probability", (F.col("span.end") - F.col("span.start")).alias("size"), (-F.col("span.start")).alias("at"), F.col("span.kind").alias("by"))
    item = F.struct(rank.alias("rank"), F.col("span.start").alias("start"), F.col("span.end").alias("end"))
    best = lambda x: ~F.exists("items", lambda y: overlaps(x, y) & (y["rank"] > x["rank"]))
    plain = lambda x: F.struct(x["start"].alias("start"), F.lit(len(KINDS)).alias("place"), x["end"].alias("end"), F.lit(ADDED).alias("kind"))
    added = chosen.groupBy("text_key", "text_hash").agg(F.collect_set(item).alias("items"))
    return rows.drop("proposed"), added.select("text_key", "text_hash", F.transform(F.filter("items", best), plain).alias("added"))


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of every whole text.

    Returns one row per row: `doc_id`, `exact` (spans with an exact format) and
    `spans` (these and the ones that the trees add), both arrays of start,
    place of the kind, end and kind, in that order; positions count code points
    and ends are exclusive. Null and empty texts have none; repeated rows get
    equal results. Other columns are ignored. The trees are fitted on all
    proposed spans whose format and context leave no doubt; every span is judged.
    """
    rows, added = _found(docs)
    both = rows.join(added, ["text_key", "text_hash"], "left")
    none = F.array().cast(f"array<{SPAN}>")
    every = F.array_sort(F.concat("exact", F.coalesce("added", none)))
    return both.select("doc_id", "exact", every.alias("spans"), "text_key", "text_hash")


def listed(spans: Column) -> Column:
    """'kind:start:end' of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with each span of personal data replaced by its kind in angle brackets; all rows and columns stay.

    Overlapping spans become one mark, that of the first. Null texts stay null.
    """
    telling = F.coalesce(F.col("text").rlike("[0-9@]") | F.col("text").rlike(SECRET_WORDS), F.lit(False))  # no span is without one of these
    some = docs.where(telling)
    found = personal_data(some.select("doc_id", "text")).where("size(spans) > 0")
    found = found.groupBy("text_key", "text_hash").agg(F.first("spans").alias("spans"))
    # The caller's columns travel as one, so none can clash with those added here.
    keyed = some.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("text_key"), F.hash("text").alias("text_hash"))
    joined = keyed.join(materialize(found), ["text_key", "text_hash"], "left")
    text = F.col("doc.text")

    def add(held: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, held["at"] + 1, span["start"] - held["at"]), F.lit("<"), span["kind"], F.lit(">"))
        fresh = F.struct(span["end"].alias("at"), F.concat(held["out"], F.array(piece)).alias("out"))
        longer = F.struct(F.greatest(held["at"], span["end"]).alias("at"), held["out"].alias("out"))
        return F.when(span["start"] >= held["at"], fresh).otherwise(longer)

    def finish(held: Column) -> Column:
        return F.concat(F.array_join(held["out"], ""), F.substring(text, held["at"] + 1, F.char_length(text)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    clean = F.when(F.col("spans").isNotNull(), F.aggregate("spans", start, add, finish)).otherwise(text)
    return docs.where(~telling).unionByName(joined.select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*"))
