"""Personal data in text: fixed formats, and identifiers found by the contexts they stand in.

Emails, IP addresses, card and phone numbers have fixed formats.  They also
seed a bootstrapped extraction: the words next to them become patterns, a
pattern is trusted by how often its place holds a trusted value among all its
occurrences in the corpus, and values with a digit that no format covers are
trusted by the share of their occurrences that such patterns surround.  After a
few rounds of scoring over this graph, a value is reported where it stands in a
trusted context, and everywhere only if most of its contexts are trusted.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"

# The formats. Each starts where a run of its first characters starts (or where
# the last match ended) and repeats possessively: the matches are those of the
# plain pattern, found in one pass over long runs.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word with a digit in it: what an identifier without a known format looks like.
IDENTIFIER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

ROUNDS = 3
MIN_CONFIDENCE = 0.6
# A value with at least this part of its occurrences in trusted contexts is an identifier everywhere.
MIN_TRUSTED_SHARE = 0.5
# What separates words, for contexts and for counting them alike.
_BREAKS = "\t\n\r\f\x0b!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        return F.length(digits).between(14, 19) & (_luhn_sum(digits) % 10 == 0)
    return F.lit(True)


def _luhn_sum(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    # Longer digit strings are no cards; the bound only spares their sum.
    places = F.sequence(F.lit(1), F.least(F.length(digits), F.lit(19)))
    return F.aggregate(places, F.lit(0), add)


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its code point span and the words before and after it."""
    gaps = F.split(text, pattern, -1)
    # Zipped first, so that the text is matched once and not again for every match.
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next")
    )
    lengths = F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))
    ends = F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n), lambda done: F.slice(done, 2, F.size(done)))
    placed = F.transform(F.arrays_zip(parts.alias("part"), ends.alias("end")), lambda p: F.struct(
        (p["end"] - F.length(p["part"]["value"])).alias("start"), p["end"].alias("end"), p["part"]["value"].alias("value"),
        _last_word(p["part"]["gap"]).alias("before"), _first_word(p["part"]["next"]).alias("after"),
    ))
    empty = F.array().cast("array<struct<start: int, end: int, value: string, before: string, after: string>>")
    # The text after the last match comes without a value.
    return F.when(text.rlike("[0-9@]"), F.filter(placed, lambda m: m["value"].isNotNull())).otherwise(empty)


def _spaced(text: Column) -> Column:
    return F.lower(F.translate(text, _BREAKS, " " * len(_BREAKS)))


def _last_word(text: Column) -> Column:
    """The last word, unless it runs on into what follows the text."""
    spaced = _spaced(text)
    return F.when(spaced.endswith(" "), F.substring_index(F.rtrim(spaced), " ", -1)).otherwise("")


def _first_word(text: Column) -> Column:
    """The first word, unless what precedes the text runs on into it."""
    spaced = _spaced(text)
    return F.when(spaced.startswith(" "), F.substring_index(F.ltrim(spaced), " ", 1)).otherwise("")


def _known(text: Column) -> Column:
    """Valid matches of every format, ordered by start and kind."""
    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(_matches(text, FORMATS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(
            m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind"), m["value"], m["before"], m["after"]
        ))

    parts = [of_kind(rank, kind) for rank, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*parts))


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Append ``spans_col``: array of (start, end, kind), ordered, in code points with the end exclusive.

    Kinds are the fixed formats (``email``, ``ip``, ``card``, ``phone``) and
    ``identifier`` for what the learned contexts add; an identifier never
    overlaps a span of a fixed format.  Spans of different formats may overlap.

    Null and empty texts have no spans.  Every row is kept, repeated ones too,
    and an existing ``spans_col`` is replaced.  Contexts are learned from the
    rows given, so an empty table has none.
    """
    docs = docs.drop(spans_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # The same text always has the same spans, so its digest can carry them back.
    found = docs.select(F.sha2(text, 256).alias("digest"), _known(text).alias("known"), _matches(text, IDENTIFIER).alias("words"))
    found = found.where("size(words) > 0 OR size(known) > 0").checkpoint()
    learned = _learned_spans(docs.select(text.alias("text")), found)
    known = F.transform(_known(text), lambda m: F.struct(m["start"], m["end"], m["kind"]))
    none = F.array().cast("array<struct<start: int, end: int, kind: string>>")
    return (
        docs.withColumns({"_digest": F.sha2(text, 256), "_known": known})
        .join(learned.toDF("_digest", "_learned"), "_digest", "left")
        .withColumn(spans_col, F.array_sort(F.concat("_known", F.coalesce("_learned", none))))
        .drop("_digest", "_known", "_learned")
    )


def _learned_spans(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Spans per text digest of the values that the contexts make trustworthy."""
    overlaps = lambda w: F.exists("known", lambda k: (k["start"] < w["end"]) & (w["start"] < k["end"]))
    others = F.filter("words", lambda w: ~overlaps(w))
    fields = ("start", "end", "value", "before", "after")
    mention = lambda m, seed: F.struct(*(m[f] for f in fields), F.lit(seed).alias("seed"))
    mentions = found.select(
        "digest",
        F.inline(F.concat(F.transform("known", lambda m: mention(m, True)), F.transform(others, lambda m: mention(m, False)))),
    )
    sides = F.array(F.struct(F.lit("before").alias("side"), F.col("before").alias("word")), F.struct(F.lit("after").alias("side"), F.col("after").alias("word")))
    edges = mentions.select("value", "seed", F.inline(sides)).where("word != ''")
    edges = edges.groupBy("side", "word", "value", "seed").agg(F.count("*").alias("n"))

    # Only words next to a seed can become patterns.
    patterns = edges.where("seed").select("side", "word").distinct()
    places = (
        texts.select(F.explode(F.split(_spaced(F.col("text")), " +")).alias("word"))
        .groupBy("word").agg(F.count("*").alias("places"))
        .join(patterns.select("word").distinct(), "word")
    )
    # All occurrences of a value count, also those next to words that are no patterns.
    totals = mentions.groupBy("value").agg(F.count("*").alias("total"))
    graph = edges.join(patterns.join(places, "word"), ["side", "word"]).join(totals, "value").checkpoint()

    trust = graph.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    for _ in range(ROUNDS):
        # Overlapping formats can name one place twice.
        confidence = F.least(F.lit(1.0), F.sum(F.col("n") * F.col("trust")) / (F.max("places") + 2))
        scored = graph.join(trust, "value").groupBy("side", "word").agg(confidence.alias("confidence"))
        held = F.col("n") * F.col("confidence")
        sure = F.when(F.col("confidence") >= MIN_CONFIDENCE, F.col("n")).otherwise(0)
        of_side = lambda n, side: F.sum(F.when(F.col("side") == side, n).otherwise(0))
        share = lambda n: F.greatest(of_side(n, "before"), of_side(n, "after")) / F.max("total")
        trust = (
            graph.join(scored, ["side", "word"]).groupBy("value")
            .agg(*(F.when(F.max("seed"), F.lit(1.0)).otherwise(share(n)).alias(name) for n, name in ((held, "trust"), (sure, "sure"))))
        )
    trusted = scored.where(F.col("confidence") >= MIN_CONFIDENCE).select("side", "word").union(
        trust.where(F.col("sure") >= MIN_TRUSTED_SHARE).select(F.lit("value"), "value")
    )
    reasons = F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("word")) for side in ("before", "after", "value")))
    spans = mentions.where("NOT seed").select("digest", "start", "end", F.inline(reasons)).join(trusted, ["side", "word"]).select(
        "digest", F.struct("start", "end", F.lit(LEARNED_KIND).alias("kind")).alias("span")
    )
    return spans.groupBy("digest").agg(F.collect_set("span").alias("spans")).checkpoint()


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names the gap."""
    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], kept, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, done)).otherwise(text)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the fixed formats."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rank = lambda s: F.array_position(F.array(*map(F.lit, (*KINDS, LEARNED_KIND))), s["kind"])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], rank(s).alias("rank"), s["end"], s["kind"])))
    fixed = F.filter("ordered", lambda s: s["kind"] != LEARNED_KIND)

    def count(kind: str) -> Column:
        return F.size(F.filter("ordered", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (
        find_personal_data(docs).select("doc_id", ordered.alias("ordered"))
        .select("doc_id", *map(count, KINDS), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("ordered")).alias("spans"))
    )
