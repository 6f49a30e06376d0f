"""Personal data in texts: well-formed identifiers, and others found by their context.

Addresses, card and phone numbers that match their patterns and checks are certain. They
also serve as seeds (after Riloff and Jones, "Learning dictionaries for information
extraction by multi-level bootstrapping", 1999). The word before a seed is a lexical
pattern. A pattern is as good as the instances it introduces, an instance as good as the
patterns that introduce it, and both are scored in turn on their graph. Good patterns then
reveal identifiers that no fixed form describes.

All work is DataFrame expressions. Texts are read once and never shuffled; the graph holds
only tokens with a digit or an at sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeweave.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: The forms of the kinds. Possessive loops and look-behinds keep the search linear in the
#: text without changing what is found from left to right.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Tokens that might identify someone, and what a token of each kind looks like.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
SHAPES = {
    "email": r"^[^@]+@[^@]+$",
    "ip": r"^[(\[]?[0-9]+([.:][0-9]+){2,}[)\].,;]?$",
    "card": r"^([^0-9]?[0-9]){12,19}[^0-9]?$",
    "phone": r"^[(+]?([-().]{0,2}[0-9]){7,15}[).,;]?$",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the weighted sum of the digits, every second one doubled from the right, ends in 0."""

    def worth(at: Column) -> Column:
        digit = digits.substr(F.length(digits) - at, F.lit(1)).cast("int") * (1 + at % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, at: total + worth(at)) % 10 == 0


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda value: F.length(_digits(value)).between(12, 19) & _luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _places(text: Column, matches: Column) -> Column:
    """Array of (start, end, value) for successive ``matches`` of a pattern in ``text``.

    No match can also occur between the one before and itself, so a plain search finds it.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, match: Column) -> Column:
        start = F.position(match, text, state["at"] + 1) - 1
        end = start + F.length(match)
        place = F.struct(start.alias("start"), end.alias("end"), match.alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["found"], place).alias("found"))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda state: state["found"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, a ``text_hash``, the well-formed ``spans`` (kind, start,
    end) and other ``tokens`` with a digit or at sign, each with the word before it."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    patterns = {**PATTERNS, "token": TOKEN}
    found = found.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"_{k}") for k, p in patterns.items()))
    found = found.select("doc_id", "text", *(_places(F.col("text"), F.col(f"_{k}")).alias(f"_{k}") for k in patterns))

    def spans(rank: int, kind: str) -> Column:
        good = F.filter(f"_{kind}", lambda m: CHECKS[kind](m["value"]))
        return F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))

    found = found.withColumn("spans", F.concat(*(spans(rank, kind) for rank, kind in enumerate(KINDS))))

    def token(m: Column) -> Column:
        before = F.col("text").substr(F.greatest(m["start"] - 39, F.lit(1)), F.least(m["start"], F.lit(40)))
        seed = F.get(F.filter("spans", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])), F.lit(0))
        whole = F.col("text").substr(seed["start"] + 1, seed["end"] - seed["start"])
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.coalesce(whole, m["value"]).alias("value"),
            F.lower(F.regexp_extract(before, r"(\S+)\s*$", 1)).alias("before"),
            F.coalesce(seed["rank"], F.lit(-1)).alias("seed"),
        )

    # An identifier of several tokens counts once, after the word before its first.
    opening = F.filter("_token", lambda m: ~F.exists("spans", lambda s: (s["start"] < m["start"]) & (s["end"] > m["start"])))
    return found.select("doc_id", F.xxhash64("text").alias("text_hash"), F.sort_array("spans").alias("spans"), F.transform(opening, token).alias("tokens"))


def score_patterns(tokens: DataFrame, rounds: int = 3) -> DataFrame:
    """``before``, ``rank`` (kind) and ``score`` of every lexical pattern.

    ``tokens`` has ``before``, ``value``, ``rank`` (the kind a token is or looks like) and
    ``seed``. Seeds count 1 throughout. A pattern scores the mean of its instances for a
    kind over all tokens it introduces, with two failures added so that rare patterns stay
    low; an instance scores the chance that not all of its patterns err.
    """
    edges = tokens.groupBy("before", "value", "rank").agg(F.max("seed").alias("seed"))
    totals = edges.groupBy("before").agg(F.count("*").alias("total"))
    edges = stored(edges.join(totals, "before").where("rank >= 0 and before != ''"), "context-graph")
    instances = edges.groupBy("value", "rank").agg(F.max("seed").cast("double").alias("worth"))
    for _ in range(rounds):
        scored = edges.join(instances, ["value", "rank"]).groupBy("before", "rank")
        patterns = scored.agg((F.sum("worth") / (F.max("total") + 2)).alias("score"))
        # A chance of exactly 1 cannot occur, so the logarithm is defined.
        chance = 1 - F.exp(F.sum(F.log(1 - F.col("score"))))
        instances = edges.join(patterns, ["before", "rank"]).groupBy("value", "rank")
        instances = instances.agg(F.greatest(F.max("seed").cast("double"), chance).alias("worth"))
    return patterns


def find_personal_data(docs: DataFrame, least_score: float = 0.8) -> DataFrame:
    """Spans of personal data in every text of ``docs`` (``doc_id``, ``text``).

    One row per input row: ``doc_id``, ``text_hash`` (``xxhash64``), ``base`` (well-formed
    identifiers) and ``spans`` (these and the ones that a pattern of ``least_score`` or more
    reveals). Both are arrays of ``start``, ``rank`` (position of the kind in ``KINDS``) and
    ``end``, in code points from 0, end exclusive, sorted. Null and empty texts have none.
    """
    scanned = stored(scan(docs), "personal-data")
    tokens = scanned.select("doc_id", "text_hash", F.inline("tokens"))
    shape = F.lit(-1)
    for rank, kind in reversed(list(enumerate(KINDS))):
        shape = F.when(F.col("value").rlike(SHAPES[kind]), rank).otherwise(shape)
    tokens = tokens.withColumn("rank", F.when(F.col("seed") >= 0, F.col("seed")).otherwise(shape)).withColumn("seed", (F.col("seed") >= 0).cast("int"))
    good = score_patterns(tokens).where(F.col("score") >= least_score)
    new = tokens.where("seed = 0 and rank >= 0").join(good, ["before", "rank"]).groupBy("doc_id", "text_hash")
    new = new.agg(F.collect_set(F.struct("start", "rank", "end")).alias("new"))
    found = scanned.join(new, ["doc_id", "text_hash"], "left")
    every = F.sort_array(F.concat("spans", F.coalesce("new", F.expr("slice(spans, 1, 0)"))))
    return found.select("doc_id", "text_hash", F.col("spans").alias("base"), every.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets."""
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))

    def step(state: Column, span: Column) -> Column:
        between = text.substr(state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        name = F.when(span["start"] >= state["at"], names[span["rank"]]).otherwise("")  # else an overlap, masked already
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["done"], between, name).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
