"""Personal data in texts: fixed formats, and further spans by boosted trees.

Spans in the fixed formats (e-mail and IP addresses, card and phone numbers
that pass their checks) are always reported. Wider generators also propose
whatever looks alike: addresses written out in words, phone numbers without a
country code, card numbers of other lengths. Gradient-boosted trees judge the
proposals by format and context. They learn from the corpus itself: spans that
pass the fixed formats' checks are positive, look-alikes that fail them
negative. The score needed is set on held-out examples.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import read_documents
from stockflow.session import materialize

KINDS = ("email", "ip", "card", "phone")
# The precision asked of added spans, and the fewest examples to learn from.
LEAST_PRECISION = 0.95
LEAST_EXAMPLES = 20
CONTEXT = 24

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WIDER = {
    "email": re.compile(r"(?<![\w.])\w{1,64}(?: ?[\[(] ?at ?[\])] ?| at )\w{1,64}(?: ?[\[(] ?dot ?[\])] ?| dot )\w{2,12}"),
    "phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"),
    "card": re.compile(r"(?<![\w.-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,3}(?![\w-])"),
}
_CUES = {
    "email": re.compile(r"mail|contact|write|@", re.I), "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I), "phone": re.compile(r"phone|call|tel|fax|mobile", re.I),
}
_SPAN = "struct<kind: int, start: int, stop: int, base: int, inside: boolean, features: array<double>>"


def passes_luhn(digits: str) -> bool:
    """Whether the card checksum of a digit string holds."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str):
    """E-mail addresses, left to right; linear in the text's length."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            last = found.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def fixed_format_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """Spans in the fixed formats: kind number, start, end, and whether the
    format's check holds. Per kind they run left to right without overlap."""
    spans = [(0, a, b, True) for a, b in _emails(text)]
    for found in _IP.finditer(text):
        spans.append((1, *found.span(), all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split("."))))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 13:
            digits = found[0].replace(" ", "").replace("-", "")
            if len(digits) >= 13:
                spans.append((2, *found.span(), 16 <= len(digits) <= 19 and passes_luhn(digits)))
    for found in _PHONE.finditer(text):
        spans.append((3, *found.span(), 8 <= sum(map(str.isdigit, found[0])) <= 15))
    return spans


def _features(text: str, kind: int, start: int, stop: int) -> list[float]:
    """Format and context of a span: lengths, digits, separators, neighbours
    and cue words nearby."""
    span, before, after = text[start:stop], text[max(0, start - CONTEXT):start], text[stop:stop + CONTEXT]
    digits = re.sub("[^0-9]", "", span[:64])
    return [float(kind), float(min(len(span), 256)), float(len(digits)), float(sum(span.count(x) for x in " -.()")),
            float(bool(digits) and passes_luhn(digits)), float(span[0] == "+"), float(before[-1:].isalnum()), float(after[:1].isalnum()),
            float(bool(_CUES[KINDS[kind]].search(before + " " + after))), float(len(set(digits)))]


def _within(spans: list[tuple[int, int]]):
    """A test of whether a span lies inside one of these."""
    spans = sorted(spans)
    starts, furthest = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    return lambda a, b: (at := bisect_right(starts, a)) > 0 and furthest[at - 1] >= b


def _is_address_part(span: str) -> bool:
    """Whether a span is the dotted start of an IP address."""
    return all(part.isdigit() and int(part) <= 255 for part in span.split("."))


def _proposals(text: str) -> list[dict]:
    fixed = fixed_format_spans(text)
    inside = _within([(a, b) for _, a, b, passed in fixed if passed])
    in_address = _within([(a, b) for kind, a, b, _ in fixed if KINDS[kind] == "ip"])
    spans = [(kind, a, b, 1 if passed else 0) for kind, a, b, passed in fixed]
    if re.search(r"[0-9]|\bat\b", text):
        taken = {(kind, a, b) for kind, a, b, _ in fixed}
        for name, pattern in _WIDER.items():
            kind = KINDS.index(name)
            spans += [(kind, *found.span(), -1) for found in pattern.finditer(text) if (kind, *found.span()) not in taken
                      and not (name == "phone" and (in_address(*found.span()) or _is_address_part(found[0])))]
    return [{"kind": kind, "start": a, "stop": b, "base": base, "inside": base < 1 and inside(a, b), "features": _features(text, kind, a, b)} for kind, a, b, base in sorted(spans)]


def propose_spans(text: Column) -> Column:
    """All proposed spans of a text, in order of kind and start. ``base`` is 1
    for a fixed format whose check holds, 0 where it fails, -1 for the wider
    generators. ``inside`` marks other spans within one whose check holds.
    Offsets count characters."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("base", pa.int32()), ("inside", pa.bool_()),
                               ("features", pa.list_(pa.float64()))]))

    @F.arrow_udf(f"array<{_SPAN}>")
    def propose(texts: pa.Array) -> pa.Array:
        return pa.array([_proposals(value.as_py() or "") for value in texts], kind)

    return propose(text)


def learn_spans(spans: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Fit the trees on proposals with a known check (features, base) and find
    the least score that reaches LEAST_PRECISION on the held-out quarter.

    All examples count: equal ones are one row, weighted by their number. None
    if there are too few examples of either kind to learn from, or no score is
    precise enough.
    """
    known = spans.where("base >= 0").select(F.col("base").cast("double").alias("label"), "features", F.xxhash64("row", "kind", "start").alias("draw"))
    held_out = (F.pmod(F.shiftright("draw", 24), F.lit(4)) == 0).alias("held_out")
    grouped = known.groupBy("label", "features", held_out).agg(F.count("*").cast("double").alias("weight"))
    examples = materialize(grouped.withColumn("features", array_to_vector("features")), "span-examples")
    counts = {row["label"]: row["n"] for row in examples.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < LEAST_EXAMPLES:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="weight").fit(examples.where("not held_out"))
    scored = model.transform(examples.where("held_out")).select("label", "weight", vector_to_array("probability")[1].alias("score"))
    right = total = 0
    least = None
    # Scores stay as they are: a rounded one could exceed all that it stands for.
    for row in scored.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("score")).collect():
        right, total = right + row["right"], total + row["n"]
        if right >= LEAST_PRECISION * total:
            least = row["score"]
    return None if least is None else (model, least)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data in whole texts: doc_id, base and spans.

    Both are arrays of (kind, start, stop), ordered, with kinds numbered as in
    KINDS and ``stop`` exclusive. ``spans`` has the ``base`` ones and those
    that the trees add. Null texts are empty.
    """
    empty = F.array().cast("array<struct<kind: int, start: int, stop: int>>")
    proposed = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", propose_spans(F.col("text")).alias("proposed"))
    proposed = materialize(proposed, "proposed-spans")
    each = proposed.select("row", F.inline("proposed"))
    learnt = learn_spans(each)
    base = F.transform(F.filter("proposed", lambda span: span["base"] == 1), lambda span: F.struct(span["kind"], span["start"], span["stop"]))
    result = proposed.select("row", "doc_id", base.cast("array<struct<kind: int, start: int, stop: int>>").alias("base"))
    if learnt is None:
        return result.select("doc_id", "base", F.col("base").alias("spans"))
    model, least = learnt
    judged = model.transform(each.where("base < 1 and not inside").withColumn("features", array_to_vector("features")))
    added = judged.where(vector_to_array("probability")[1] >= least).groupBy("row").agg(F.collect_set(F.struct("kind", "start", "stop")).alias("added"))
    joined = result.join(added, "row", "left")
    return joined.select("doc_id", "base", F.array_sort(F.array_union("base", F.coalesce("added", empty))).alias("spans"))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["stop"])), ",")


def _count(number: int) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == number)).cast("long")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, digest and places of personal data in every document."""
    found = find_personal_data(read_documents(spark, tables))
    counts = [_count(number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
