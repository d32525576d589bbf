"""Find and mask personal data: strict formats, and look-alikes that boosted trees select.

E-mail and IP addresses, payment cards and phone numbers in their strict formats are always found.
Wider generators propose more, overlapping candidates, such as ``name (at) host.org``, phone numbers without
a country code, or passwords and access tokens. Gradient-boosted trees learn to tell them from harmless look-alikes by
strict finds that are rewritten in place, and a threshold set on examples not learned from keeps only those of
high precision. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.runtime import table_path, written

KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, "secret")

# Each run is matched from its start and without going back, so long runs take linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\x20?[.,]\x20?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{3,4}(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{12,}+",
}
MAY_HOLD = {"email": r"@|[(\[]at[)\]]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]", "secret": "[0-9]"}
# Words shortly before a candidate that tell what it is.
CUES = (r"(?i)(?:tel|phone|call|mobile|fax|mail|contact|write)[^\p{L}]*$",
        r"(?i)(?:token|key|secret|passwor[dt]|pwd|auth|credentials?)[^\p{L}0-9]*$",
        r"(?i)(?:order|invoice|no|nr|item|ref|part|version|section|page|commit|file)[^\p{L}]*$")

_SPAN = "array<struct<start:int,end:int,value:string>>"


def find_all(text: Column, pattern: str, may_hold: str) -> Column:
    """All leftmost, non-overlapping matches as ``start``, ``end`` (code points) and ``value``."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = lambda seen, part: seen["at"] + F.length(part["gap"])
    added = lambda seen, part: F.struct(
        (start(seen, part) + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
        F.when(part["value"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(F.struct(
            start(seen, part).alias("start"), (start(seen, part) + F.length(part["value"])).alias("end"),
            part["value"].alias("value"))))).alias("spans"))
    none = F.array().cast(_SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), added, lambda seen: seen["spans"])
    return F.when(F.regexp_like(text, F.lit(may_hold)), found).otherwise(none)


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a strict format can be what it looks like."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = lambda part: F.ltrim(part, F.lit("0"))
        return F.forall(F.split(value, r"\."), lambda part: (F.length(short(part)) < 3) | ((F.length(short(part)) == 3) & (short(part) <= "255")))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _labelled(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(ALL_KINDS.index(kind)).alias("kind_no"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def with_strict_spans(documents: DataFrame) -> DataFrame:
    """Add ``_strict``: the valid strict finds of every whole text, by start and kind; none in a null text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.withColumns({f"_{kind}": find_all(text, STRICT[kind], MAY_HOLD[kind]) for kind in KINDS})

    def valid(kind: str) -> Column:
        return _labelled(F.filter(f"_{kind}", lambda s: is_valid(kind, s["value"])), kind)

    return found.withColumn("_strict", F.array_sort(F.concat(*map(valid, KINDS)))).drop(*[f"_{kind}" for kind in KINDS])


def with_candidates(texts: DataFrame) -> DataFrame:
    """Add ``_wide``: what the wide generators propose, with the features that the trees use.

    No feature repeats what the strict formats ask for, so that the trees judge what lacks it by its form and surroundings."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def described(kind: str) -> Column:
        def candidate(s: Column) -> Column:
            before = F.substring(text, F.greatest(s["start"] - 15, F.lit(1)), F.least(s["start"], F.lit(16)))
            after, value = F.substring(text, s["end"] + 1, F.lit(1)), s["value"]
            count = lambda pattern: F.regexp_count(value, F.lit(pattern))
            features = [F.lit(ALL_KINDS.index(kind)), F.length(value), count("[0-9]"), count("[0-9]+"), count("[A-Za-z]"), count(r"[\x20().,/-]"),
                        F.regexp_like(before, F.lit(r"[\p{L}\p{N}$.,-]$")), F.regexp_like(after, F.lit(r"[\p{L}%]")),
                        *[F.regexp_like(before, F.lit(cue)) for cue in CUES]]
            return F.struct(s["start"].alias("start"), F.lit(ALL_KINDS.index(kind)).alias("kind_no"), s["end"].alias("end"), F.lit(kind).alias("kind"),
                            F.array(*[f.cast("double") for f in features]).alias("features"))

        return F.transform(f"_wide_{kind}", candidate)

    proposed = texts.withColumns({f"_wide_{kind}": find_all(text, WIDE[kind], MAY_HOLD[kind]) for kind in WIDE})
    return proposed.withColumn("_wide", F.concat(*map(described, WIDE))).drop(*[f"_wide_{kind}" for kind in WIDE])


def _rewritten(value: Column, kind: Column) -> Column:
    """Strict finds in other words: ``lead``, new ``value`` and the ``kind_no`` it is an example of, -1 for a harmless look-alike."""
    digits, invented = F.regexp_replace(value, "[^0-9]", ""), F.substring(F.sha2(F.reverse(value), 256), 1, 20)
    local = F.substring(digits, -10, 10)
    grouped = F.concat_ws(" ", F.substring(local, 1, 3), F.substring(local, 4, 3), F.substring(local, 7, 4))
    example = lambda lead, text, of: F.struct(F.lit(lead).alias("lead"), text.alias("value"), F.lit(ALL_KINDS.index(of) if of else -1).alias("kind_no"))
    anywhere = [example(f" {word} {sign} ", F.concat(F.lit(quote), invented), "secret") for word, sign, quote in (
        ("token", "=", '"'), ("api_key", ":", ""), ("password", ":", ""), ("secret", "=", "'"))]
    anywhere += [example(lead, invented, None) for lead in (" commit ", " ", " file ")]
    plain = F.regexp_replace(value, "[0-9]", "")
    by_kind = {
        "email": [example(" ", F.regexp_replace(plain, "@", " (at) "), "email"), example(" from ", F.regexp_replace(plain, r"@.*?([^.@]+\.[^.]+)$", " (at) $1"), "email"),
                  example(" ", F.regexp_replace(value, "@", " (at) "), "email"), example(" mail ", F.regexp_replace(value, "@", " [at] "), "email"),
                  example(" ", F.regexp_replace(F.regexp_replace(value, "@", " (at) "), r"\.", " (dot) "), "email")],
        "phone": [example(" call ", grouped, "phone"), example(" phone: ", F.regexp_replace(grouped, " ", "-"), "phone"), example(" tel. ", local, "phone"),
                  example(" order ", local, None), example(" invoice no. ", grouped, None), example(" ", local, None), example(" item ", F.regexp_replace(grouped, " ", "-"), None)],
        "card": [example(" ", F.concat(F.translate(F.substring(digits, 1, 1), "0123456789", "1234567890"), F.substring(digits, 2, 18)), None)],
    }
    chosen = F.array(*anywhere)
    for name, examples in by_kind.items():
        chosen = F.when(kind == name, F.concat(F.array(*anywhere), F.array(*examples))).otherwise(chosen)
    return chosen


def span_examples(documents: DataFrame) -> DataFrame:
    """``key``, ``features`` and ``label`` of candidates to learn from.

    Each strict find is written anew in several ways between the words around it. What the generators propose in the
    documents themselves counts as harmless unless a telling word stands before it.
    """
    found = written(with_candidates(with_strict_spans(documents.select("text"))), "sampled-spans")
    finds = found.select("text", F.explode("_strict").alias("s"))
    around = finds.select(F.substring("text", F.greatest(F.col("s.start") - 30, F.lit(1)), F.least("s.start", F.lit(30))).alias("before"),
                          F.substring("text", F.col("s.end") + 1, F.lit(15)).alias("after"),
                          F.explode(_rewritten(F.substring("text", F.col("s.start") + 1, F.col("s.end") - F.col("s.start")), F.col("s.kind"))).alias("new"))
    lead = F.concat("before", "new.lead")
    made = around.select(F.concat(lead, "new.value", "after").alias("text"), F.length(lead).alias("_from"),
                         (F.length(lead) + F.length("new.value")).alias("_to"), F.col("new.kind_no").alias("_is"))
    fits = with_candidates(made).select("text", "_is", F.explode(F.filter(
        "_wide", lambda s: (s["start"] < F.col("_to")) & (s["end"] > F.col("_from")))).alias("s"))
    rewritten = fits.select("text", "s.start", "s.features", (F.col("_is") == F.col("s.kind_no")).cast("double").alias("label"))
    alone = F.filter("_wide", lambda s: ~F.exists("_strict", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
                     & (F.aggregate(F.slice(s["features"], -len(CUES), 2), F.lit(0.0), lambda total, cue: total + cue) == 0))
    natural = found.select("text", F.explode(alone).alias("s")).select("text", "s.start", "s.features", F.lit(0.0).alias("label"))
    key = F.pmod(F.xxhash64("text", "start"), F.lit(1_000_000)).alias("key")
    return rewritten.unionByName(natural).select(key, "features", "label")


@dataclass(frozen=True)
class SpanSelector:
    """Boosted trees as nested conditions, and the sum from which a candidate is selected."""

    trees: tuple
    threshold: float

    def selects(self, features: Column) -> Column:
        def value(node) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            feature, border, low, high = node
            return F.when(features[feature] <= border, value(low)).otherwise(value(high))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + value(tree) * weight
        return total >= self.threshold


def _conditions(node):
    if node.numDescendants() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _conditions(node.leftChild()), _conditions(node.rightChild())


def fit_selector(examples: DataFrame, caution: int = 9) -> SpanSelector | None:
    """Learn from ``key``, ``features`` and ``label`` which candidates are personal data.

    A quarter of the examples, by ``key``, sets the threshold where most of it is selected if a wrong selection
    costs as much as ``caution`` misses. Returns nothing where examples of either label are missing, or no threshold
    pays; then only strict finds count.
    """
    rows = written(examples.select("key", "label", array_to_vector("features").alias("features")), "span-examples")
    learned = rows.filter("key % 4 != 0")
    if learned.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(learned)
    trees = tuple((weight, _conditions(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees))
    # Few trees have few distinct sums, so this table is short whatever the number of candidates.
    total = F.round(vector_to_array("rawPrediction")[1], 6)
    judged = model.transform(rows.filter("key % 4 = 0")).groupBy(total.alias("total")).agg(
        F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("total")).collect()
    gain = best = 0
    threshold = None
    for row in judged:
        gain += row.right - caution * (row.n - row.right)
        if gain > best:
            best, threshold = gain, row.total
    return SpanSelector(trees, threshold - 1e-5) if threshold is not None else None


def with_spans(documents: DataFrame, most_documents: int = 20_000) -> DataFrame:
    """Add ``_strict`` and ``_spans``, all personal data of every whole text, by start and kind.

    Both are arrays of ``start``, ``kind_no``, ``end`` (code points, end exclusive) and ``kind``. Strict
    finds always stay; a selected candidate is added if it overlaps none of them and no earlier one. The
    trees learn from about ``most_documents`` documents, chosen by a hash of the text; everything else
    covers all rows. A null or empty text has no spans.
    """
    share = min(1.0, most_documents / max(1, documents.count()))
    selector = fit_selector(span_examples(documents.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)))
    none = F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string>>")
    if not selector:
        return with_strict_spans(documents).withColumn("_spans", F.col("_strict"))
    found = with_candidates(with_strict_spans(documents))
    apart = lambda s: ~F.exists("_strict", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
    alone = F.array_sort(F.filter("_wide", lambda s: selector.selects(s["features"]) & apart(s)))
    plain = F.transform(alone, lambda s: F.struct(s["start"], s["kind_no"], s["end"], s["kind"]))
    chosen = F.aggregate(plain, none, lambda kept, s: F.when(F.exists(kept, lambda k: k["end"] > s["start"]), kept).otherwise(F.concat(kept, F.array(s))))
    return found.withColumn("_spans", F.array_sort(F.concat("_strict", chosen))).drop("_wide")


def _written_out(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked_documents(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]``, ``[PHONE]``
    or ``[SECRET]``. Overlapping spans become one, named after the first; other texts stay as they are."""
    whole = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document")
    found = with_spans(documents.select(whole, "text"))
    last = lambda kept: F.element_at(kept, -1)
    joined = F.aggregate("_spans", F.array().cast("array<struct<start:int,end:int,kind:string>>"), lambda kept, s: F.when(
        (F.size(kept) > 0) & (F.get(kept, F.size(kept) - 1)["end"] > s["start"]),
        F.concat(F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))), F.array(F.struct(
            last(kept)["start"].alias("start"), F.greatest(last(kept)["end"], s["end"]).alias("end"), last(kept)["kind"].alias("kind"))))
    ).otherwise(F.concat(kept, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))))
    merged = found.withColumn("_merged", joined)
    end_before = lambda i: F.coalesce(F.get("_merged", i - 1)["end"], F.lit(0))
    parts = F.transform("_merged", lambda s, i: F.concat(
        F.substring("text", end_before(i) + 1, s["start"] - end_before(i)), F.lit("["), F.upper(s["kind"]), F.lit("]")))
    rest = F.substring("text", end_before(F.size("_merged")) + 1, F.length("text"))
    masked = merged.withColumn("_masked", F.when(F.size("_merged") > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(F.col("text")))
    return masked.select(*[F.col("_masked").alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns])


def corpus_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of the whole ``documents`` table: strict finds counted by kind and hashed, and all spans."""
    found = with_spans(spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("_strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_written_out("_strict"), 256).alias("base_sha256"), _written_out("_spans").alias("spans"))
