"""Personal data in texts: fixed patterns, and further spans that several weak labelers agree on.

Emails, IP addresses, card and phone numbers that pass their checks always
count.  Long numbers and access tokens have no such check.  For them and all
other candidates, labelers vote for, against or not at all: by shape, by lists
of known prefixes and words, and by the words around a span.  Expectation
maximisation over the table of vote patterns estimates how reliable each
labeler is, without any labelled data.  The resulting probabilities then train
a span classifier on features that the labelers don't see, and its verdict
adds spans.  All work on texts is done by built-in SQL functions; only the
tables of patterns and weights, whose size is fixed, reach the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cadenza.llm.skew import checkpointed

# The local part of an email can only begin where a run of its characters does, or where the last match ended;
# saying so, and never giving characters back, keeps the search linear in the length of a run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![A-Za-z0-9.+])[0-9](?:[\x20-]?[0-9]){8,}+(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}+",
}
BASE = ["email", "ip", "card", "phone"]
MAIL_DOMAINS = r"\.(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|us|br|test|example)$"
CARD_PREFIXES = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
NAMING = r"(?i)(token|secret|key|password|passwd|api|auth|bearer|e-?mail|contact|tel|phone|call|mobile|card|visa|account|iban|ssn|id|ip|address|server|host)\W{0,4}$"
HARMLESS = r"(?i)(version|licen[sc]e\w*|by|by-nc|isbn|page|chapter|section|commit|sha\d*|md5|checksum|build|release)\W{0,3}$"


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.split(F.reverse(digits), "")
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 1, F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda total, d: total + d) % 10 == 0


def candidates(docs: DataFrame) -> DataFrame:
    """(doc, kind, start, end, value, before, after): all matches of the patterns in columns ``doc`` and ``text``.

    Places are counted in code points, the end exclusive.  ``before`` and
    ``after`` are the text around a match, up to 24 and 4 characters of it.
    """
    part = "transform(split(text, r'{0}', -1), p -> struct(char_length(p) AS n, right(p, 24) AS before, left(p, 4) AS after))"
    kinds = [F.struct(F.lit(kind).alias("kind"), F.expr(part.format(pattern)).alias("parts"),
                      F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values")) for kind, pattern in PATTERNS.items()]
    mails, others = F.array(kinds[0]), F.array(*kinds[1:])
    none = F.slice(mails, 1, 0)
    text = docs.filter("text RLIKE '[0-9@]'")
    found = text.select("doc", F.concat(F.when(F.col("text").contains("@"), mails).otherwise(none),
                                        F.when(F.col("text").rlike("[0-9]"), others).otherwise(none)).alias("found"))
    found = found.select("doc", F.filter("found", lambda kind: F.size(kind["values"]) > 0).alias("found")).filter("size(found) > 0")
    once = found.groupBy("doc").agg(F.first("found").alias("found")).select("doc", F.explode("found").alias("at")).select("doc", "at.*")
    pairs = F.expr("transform(values, (value, i) -> struct(value, parts[i].n AS gap, parts[i].before AS before, parts[i + 1].after AS after))")
    placed = once.select("doc", "kind", F.posexplode(pairs).alias("i", "at")).select("doc", "kind", "i", "at.*").withColumn("length", F.char_length("value"))
    so_far = Window.partitionBy("doc", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).select(
        "doc", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value", "before", "after")


def checked(found: DataFrame) -> DataFrame:
    """Add ``digits`` and ``valid``: whether a match of a base kind passes its check."""
    digits = F.col("digits")
    count = F.length(digits)
    small = F.forall(F.split("value", r"\."), lambda part: part.rlike(r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    rule = (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", F.when(count.between(13, 19), luhn(digits)).otherwise(False))
            .when(F.col("kind") == "phone", count.between(9, 15)).otherwise(False))
    return found.withColumn("digits", F.regexp_replace("value", "[^0-9]", "")).withColumn("valid", rule)


def votes(found: DataFrame) -> DataFrame:
    """Add ``votes``: 1, -1 or 0 from each labeler."""
    kind, value, digits = F.col("kind"), F.col("value"), F.col("digits")

    def ballot(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    mixed = F.length(digits) >= 4
    labelers = [
        # Shapes
        ballot(F.col("valid") | ((kind == "secret") & mixed & (F.length(value) >= 24)), kind.isin("ip", "phone") & ~F.col("valid")),
        ballot(kind.isin("card", "number") & F.length(digits).between(13, 19), kind.isin("card", "number") & ~F.length(digits).between(9, 19)),
        # Known endings and beginnings
        ballot((kind == "email") & value.rlike(MAIL_DOMAINS) | kind.isin("card", "number") & digits.rlike(CARD_PREFIXES) & (F.length(digits) >= 13),
               digits.rlike("^(.)\\1+$") | (kind == "secret") & value.rlike("^[A-Za-z]+[-_/][A-Za-z0-9_/-]*$")),
        # The words before, and marks around
        ballot(F.col("before").rlike(NAMING), F.col("before").rlike(HARMLESS)),
        ballot(F.col("before").rlike("[\"'<(:=]\\s?$") & (kind != "number"), F.col("before").rlike("[/.#$€£]$")),
    ]
    return found.withColumn("votes", F.array(*(labeler.cast("int") for labeler in labelers)))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a span with each vote pattern is personal data, by expectation maximisation.

    ``patterns`` lists the distinct patterns with their counts.  The start
    favours the majority of votes, which fixes what is called personal.
    """
    chance = {votes_: 1 / (1 + exp(-sum(votes_) - 0.1)) for votes_, _ in patterns}
    labelers = range(len(patterns[0][0])) if patterns else ()
    for _ in range(rounds):
        weight = [sum(n * (chance[v] if true else 1 - chance[v]) for v, n in patterns) + 2 for true in (0, 1)]
        table = [[{vote: (sum(n * (chance[v] if true else 1 - chance[v]) for v, n in patterns if v[k] == vote) + (2 if vote == (2 * true - 1) else 1))
                   / (weight[true] + 2) for vote in (-1, 0, 1)} for k in labelers] for true in (0, 1)]
        for v, _ in patterns:
            odds = log(weight[1] / weight[0]) + sum(log(table[1][k][v[k]] / table[0][k][v[k]]) for k in labelers)
            chance[v] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return chance


def span_features(kind: Column, value: Column, before: Column, after: Column) -> Column:
    """Coarse features of a span: kind with length, with the variety of its characters, and with its surroundings."""
    letters = F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    variety = F.size(F.array_distinct(F.split(value, "")))
    return F.array(
        F.concat_ws(":", F.lit("length"), kind, F.least(F.floor(F.length(value) / 4), F.lit(16))),
        F.concat_ws(":", F.lit("letters"), kind, F.floor(letters * 4 / F.greatest(F.length(value), F.lit(1)))),
        F.concat_ws(":", F.lit("variety"), kind, F.least(F.floor(variety / 3), F.lit(8))),
        F.concat_ws(":", F.lit("before"), kind, F.when(before.rlike(r"[\p{L},.]\s$"), "prose").when(before.rlike(r"[\"'=:]\s*$"), "named").when(before == "", "start").otherwise("other")),
        F.concat_ws(":", F.lit("after"), kind, F.when(after.rlike(r"^[\s.,;!?\"')]"), "free").when(after == "", "end").otherwise("joined")),
    )


def classify(found: DataFrame) -> DataFrame:
    """Add ``chance``: the span classifier's probability, learned from the labelers' agreement on these spans."""
    voted = votes(found).withColumn("features", span_features(F.col("kind"), F.col("value"), F.col("before"), F.col("after")))
    patterns = sorted((tuple(row.votes), row.n) for row in voted.groupBy("votes").agg(F.count("*").alias("n")).collect())
    chance = reliabilities(patterns)
    if not chance:
        return voted.withColumn("chance", F.lit(0.0))
    agreed = F.create_map(*(F.lit(x) for v, p in chance.items() for x in (",".join(map(str, v)), p)))
    soft = voted.withColumn("label", agreed[F.array_join(F.col("votes").cast("array<string>"), ",")])
    sums = soft.select(F.explode(F.concat(F.array(F.lit("")), "features")).alias("feature"), "label").groupBy("feature").agg(
        F.round(F.sum("label"), 6).alias("yes"), F.round(F.sum(1 - F.col("label")), 6).alias("no")).collect()
    total = next(row for row in sums if row.feature == "")
    # Five features that depend on each other count as two.
    weights = {row.feature: 0.4 * (log((row.yes + 1) / (total.yes + 2)) - log((row.no + 1) / (total.no + 2))) for row in sums}
    known = F.create_map(*(F.lit(x) for feature, weight in sorted(weights.items()) for x in (feature, weight)))
    odds = F.aggregate("features", F.lit(log((total.yes + 1) / (total.no + 1))), lambda total_, feature: total_ + F.coalesce(known[feature], F.lit(0.0)))
    return soft.withColumn("chance", 1 / (1 + F.exp(-odds)))


def find_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chance: float = 0.5) -> DataFrame:
    """(doc_id, spans): personal data in every text, as an array of kind, start, end and ``base``.

    Spans are ordered by kind as in ``PATTERNS`` and by start; places are code
    points, ends exclusive.  Valid emails, IP addresses, card and phone
    numbers have ``base`` set; numbers and secrets that the classifier finds
    likelier personal than ``least_chance`` do not, and overlap no base span.
    Each row of the input gives one row; a null or empty text has no spans.
    """
    keyed = docs.select(docs[doc_id].alias("id"), F.struct(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("hash")).alias("doc"), docs[text].alias("text"))
    found = classify(checked(checkpointed(candidates(keyed.select("doc", "text"))))).filter(
        "valid OR kind IN ('number', 'secret') AND chance > %r" % least_chance)
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(PATTERNS) for x in (kind, i)))
    span = F.struct(order[F.col("kind")].alias("place"), "start", "end", "kind", F.col("valid").alias("base"))
    per_doc = found.groupBy("doc").agg(F.sort_array(F.collect_list(span)).alias("all"))
    free = F.filter("all", lambda s: s["base"] | ~F.exists("all", lambda b: b["base"] & (b["start"] < s["end"]) & (s["start"] < b["end"])))
    spans = F.transform(free, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    per_doc = per_doc.select(F.xxhash64("doc").alias("key"), spans.alias("spans"))
    out = keyed.select("id", F.xxhash64("doc").alias("key")).join(per_doc, "key", "left")
    return out.select(F.col("id").alias(doc_id), F.coalesce("spans", F.array().cast(per_doc.schema["spans"].dataType)).alias("spans"))
