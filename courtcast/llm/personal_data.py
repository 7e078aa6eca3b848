"""Personal data in texts: strict patterns, and weaker candidates judged by learned labelers.

Strict matches always count. Everything else that looks like personal data is
a candidate, on which several labelers vote: its format, a gazetteer, the words
around it, its grouping and its borders. Expectation-maximisation estimates
from their agreement alone how far each labeler can be trusted; the resulting
probabilities train a logistic classifier over the candidates' features, which
decides. All of it runs as built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
# Strict patterns. They never step back into a run of characters, so their time is linear in the text;
# \G lets an address begin right where the one before ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wider patterns, whose matches are candidates only: spelled-out addresses, long-form IP addresses, national numbers.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
# Gazetteers: what real values begin or end with, and values that stand for no person.
KNOWN = {"email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|at|ch)$", "ip": r"^[1-9]",
         "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)", "phone": r"^\+?(00|1|3[0-9]|4[0-9]|\()"}
RESERVED = {"email": r"(?i)^(no-?reply|example|test)@", "ip": r"^(0|10|127|169\.254|192\.168|255)\.",
            "card": r"^(.)\1+$", "phone": r"^[^1-9]*$"}
CUES = {"email": r"\b(e-?mail|mail|contact|write|kontakt|correo|courriel)\b", "ip": r"\b(ip|host|server|address|adresse)\b",
        "card": r"\b(card|visa|mastercard|amex|credit|karte|carte|tarjeta)\b",
        "phone": r"\b(tel|telephone|phone|call|fax|mobile|cell|telefon|telefono|tél)\b"}
COUNTER_CUES = r"(\b(version|token|order|invoice|isbn|id|no|nr|ref|page|key|hash)\b|[=#$€£/])[^a-z]*$"
LABELERS = 5
CONTEXT = 32


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, and not again for every element of an inner array."""
    return F.get(F.transform(F.array(value), body), 0)


def _running_sums(lengths: Column, block: int = 256) -> Column:
    """Sums of all earlier elements, block by block, so that long arrays are not copied for every element."""
    def before(values: Column, start: Column) -> Column:
        step = F.aggregate(values, F.struct(start.alias("at"), F.array().cast("array<long>").alias("out")),
                           lambda a, n: F.struct((a["at"] + n).alias("at"), F.concat(a["out"], F.array(a["at"])).alias("out")))
        return step["out"]

    def summed(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, n: a + n))
        return F.flatten(F.zip_with(blocks, before(totals, F.lit(0).cast("long")), before))

    return _bound(lengths, lambda all_of: _bound(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(all_of) - 1) / block).cast("int")),
                    lambda i: F.slice(all_of, i * block + 1, block)), summed))


def _matches(kind: str, pattern: str, wide: bool) -> Column:
    """All matches of a pattern in ``text``, leftmost first and apart: kind, start, end, value and surroundings.

    Positions are code points from 0. A text's matches and the gaps between
    them take turns, so running sums of their lengths give the positions.
    """
    def located(parts: Column) -> Column:
        found, gaps = parts["found"], parts["gaps"]
        lengths = F.zip_with(gaps, found, lambda g, m: (F.length(g) + F.coalesce(F.length(m), F.lit(0))).cast("long"))
        rows = F.arrays_zip(found.alias("m"), gaps.alias("gap"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"),
                            _running_sums(lengths).alias("at"))
        spans = F.transform(rows, lambda r: F.struct(
            F.lit(kind).alias("kind"), F.lit(wide).alias("wide"), (r["at"] + F.length(r["gap"])).alias("start"),
            (r["at"] + F.length(r["gap"]) + F.length(r["m"])).alias("end"), r["m"].alias("value"),
            F.lower(F.right(r["gap"], F.lit(CONTEXT))).alias("before"), F.left(r["next"], F.lit(1)).alias("after")))
        # Nothing but an email address is shorter than 1.1.1.1; the last gap has no match after it.
        return F.filter(spans, lambda x: F.length(x["value"]) >= (1 if kind == "email" else 7))

    parts = F.struct(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"), F.split("text", pattern).alias("gaps"))
    return F.when(F.regexp_like("text", F.lit(pattern)), _bound(parts, located))


def _digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _by_kind(patterns: dict[str, str], column: Column) -> Column:
    out = F.lit(False)
    for kind, pattern in patterns.items():
        out = F.when(F.col("kind") == kind, column.rlike(pattern)).otherwise(out)
    return out


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Strict matches (``strict`` true) and candidates of every whole text, one row each.

    Rows of one document share ``row``; a document without any has one row
    whose ``kind`` is null. Matches of a strict pattern that fail its check (an
    address part over 255, a card number's length or check digit, a phone
    number's length) are candidates too.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lists = [_matches(kind, pattern, wide) for wide, patterns in ((False, STRICT), (True, WIDE)) for kind, pattern in patterns.items()]
    none = F.array().cast("array<struct<kind:string,wide:boolean,start:long,end:long,value:string,before:string,after:string>>")
    found = F.when(F.col("text").rlike(r"[0-9@]|[\[(]at[\])]"), F.flatten(F.array(*[F.coalesce(x, none) for x in lists])))
    spans = texts.select("id", "row", F.explode_outer(found).alias("s")).select("id", "row", "s.*")
    digits = F.length(_digits())
    checked = (F.when(F.col("kind") == "email", F.lit(True))
               .when(F.col("kind") == "ip", ~F.exists(F.split("value", r"\."), lambda p: p.cast("double") > 255))
               .when(F.col("kind") == "card", digits.between(13, 19) & F.call_function("luhn_check", _digits()))
               .when(F.col("kind") == "phone", digits.between(9, 15)))
    spans = spans.withColumn("strict", F.when(F.col("wide"), F.lit(False)).otherwise(checked))
    # Of very short and very long numbers that fail, a labeler could say nothing; the document keeps its row.
    judged = F.col("strict") | F.col("wide") | F.length("value").between(12, 40)
    return spans.select("id", "row", *[F.when(judged, F.col(c)).alias(c) for c in spans.columns[2:]])


def votes() -> Column:
    """Each labeler's vote on a span: 1 for personal data, -1 against, 0 for none."""
    def vote(yes: Column, no: Column) -> Column:
        return F.when(no, -1).when(yes, 1).otherwise(0)

    bare = F.when(F.col("kind") == "card", _digits()).otherwise(F.col("value"))
    edge = (F.col("before") == "") | F.col("before").rlike(r"[\s(\[<:,;\"']$")
    closed = F.coalesce(F.col("after") == "", F.lit(True)) | F.col("after").rlike(r"[\s)\]>.,;:!?\"']")
    return F.array(
        vote(F.col("strict"), ~F.col("strict") & ~F.col("wide")),
        vote(_by_kind(KNOWN, bare), _by_kind(RESERVED, bare)),
        vote(_by_kind(CUES, F.col("before")), F.col("before").rlike(COUNTER_CUES)),
        vote(F.col("value").rlike(r"^([0-9]{4}[ -]){3}[0-9]{4}$|[0-9)][ -][0-9]{3,4}[ -][0-9]{3,4}$|@|\.[0-9]+\."), F.lit(False)),
        vote(edge & closed, ~edge | ~closed))


def features() -> Column:
    """What the classifier sees of a span: its kind, its votes and its length and make-up in coarse steps."""
    return F.concat(F.transform(F.array(*[F.lit(k) for k in KINDS]), lambda k: (F.col("kind") == k).cast("double")),
                    F.col("votes").cast("array<double>"),
                    F.array(F.round(F.log2(F.length("value"))), F.col("value").rlike(r"[ .()-]").cast("double"),
                            F.round(4 * F.length(_digits()) / F.length("value")) / 4))


def estimate_reliability(patterns: DataFrame, rounds: int = 12) -> DataFrame:
    """Expectation-maximisation over patterns of votes (``kind``, ``votes``, ``n``): adds ``p``, the chance of personal data.

    Within a kind, labelers are taken to vote independently given the truth.
    The first round trusts every vote alike. Only the fixed-size rates of each
    kind, labeler and vote pass through the driver.
    """
    log_odds: dict[str, float] = {f"{i}:{v}": float(v) for i in range(LABELERS) for v in (-1, 0, 1)}
    scored = patterns
    for step in range(rounds + 1):
        table = F.create_map(*[F.lit(x) for pair in log_odds.items() for x in pair])
        own = F.lit("") if step == 0 else F.concat("kind", F.lit(":"))
        terms = F.transform("votes", lambda v, i: F.try_element_at(table, F.concat(own, i.cast("string"), F.lit(":"), v.cast("string"))))
        total = F.aggregate(terms, F.coalesce(F.try_element_at(table, F.col("kind")), F.lit(0.0)), lambda a, x: a + F.coalesce(x, F.lit(0.0)))
        scored = patterns.withColumn("p", 1 / (1 + F.exp(-total)))
        if step == rounds:
            break
        votes_cast = scored.select("kind", "n", "p", F.posexplode("votes").alias("i", "v"))
        rates = votes_cast.groupBy("kind", "i", "v").agg(F.sum(F.col("n") * F.col("p")).alias("yes"),
                                                         F.sum(F.col("n") * (1 - F.col("p"))).alias("no")).collect()
        log_odds = {}
        for kind in {r["kind"] for r in rates}:
            yes, no = (sum(r[c] for r in rates if r["kind"] == kind and r["i"] == 0) for c in ("yes", "no"))
            log_odds[kind] = math.log((yes + 1) / (no + 1))
            for r in rates:
                if r["kind"] == kind:
                    # One made-up vote for each value of each labeler keeps rare votes from deciding alone.
                    log_odds[f"{kind}:{r['i']}:{r['v']}"] = math.log((r["yes"] + 1) / (yes + 3)) - math.log((r["no"] + 1) / (no + 3))
    return scored


def fit_span_classifier(spans: DataFrame) -> Column:
    """Learn from all spans which candidates are personal data; the condition that accepts one."""
    seen = cut_lineage(spans.where("kind is not null").groupBy("kind", "votes", "features").agg(F.count("*").alias("n")))
    labelled = estimate_reliability(cut_lineage(seen.groupBy("kind", "votes").agg(F.sum("n").alias("n"))))
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("share")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("share"))))
    rows = seen.join(labelled.drop("n"), ["kind", "votes"]).select("features", "n", both.alias("y")).select(
        array_to_vector("features").alias("features"), "y.label", (F.col("n") * F.col("y.share")).alias("weight"))
    if rows.isEmpty():
        return F.lit(False)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(rows)
    margin = F.aggregate(F.zip_with("features", F.array(*[F.lit(float(c)) for c in model.coefficients]), lambda x, c: x * c),
                         F.lit(float(model.intercept)), lambda a, x: a + x)
    return margin > 0


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's personal data: ``base`` (strict matches) and ``spans`` (with accepted candidates).

    Both are arrays of kind, start and end (code points, end exclusive), by
    kind in the order of ``KINDS``, then start. A candidate that overlaps a
    strict match, or another accepted one that starts before it, is dropped.
    Null and empty texts have none; every row of ``docs`` gives one row, also
    where ids repeat or are null.
    """
    spans = cut_lineage(find_spans(docs, id_col, text_col).withColumn("votes", votes()).withColumn("features", features())
                        .drop("value", "before", "after", "wide"))
    accepted = F.col("strict") | fit_span_classifier(spans)
    spans = spans.select("id", "row", *[F.when(accepted, F.col(c)).alias(c) for c in ("kind", "start", "end", "strict")])
    order = Window.partitionBy("row").orderBy("start", F.col("strict").desc(), F.col("end").desc(), "kind")
    clear = ((F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) <= F.col("start"))
             & F.coalesce(F.min(F.when(F.col("strict"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing)) >= F.col("end"), F.lit(True)))
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.struct(place.alias("place"), "start", "end", "kind")

    def listed(condition: Column) -> Column:
        ordered = F.sort_array(F.collect_list(F.when(condition, span)))
        return F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return (spans.withColumn("clear", clear).groupBy("row").agg(
        F.first("id").alias(id_col), listed(F.col("strict")).alias("base"),
        listed(F.col("strict") | (F.col("kind").isNotNull() & F.col("clear"))).alias("spans")).drop("row"))


def span_text(spans: str) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
