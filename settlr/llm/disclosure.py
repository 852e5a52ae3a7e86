"""Finds and removes personal data, and the terms that give it away.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  The
corpus then tells which terms reveal one of these values although they are not personal
data by form, such as a name that always stands in a text with one address: how often a
term and a value occur in the same text, against how often the term occurs at all,
estimates how much the term tells about the value.  Terms above the thresholds are removed everywhere.

Everything runs as DataFrame functions.  The patterns are written so that Java's matcher
neither tries a start twice nor recurses, however long a run of characters is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlr.sinks.tables import materialize

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: Of whole runs of digits with single spaces or hyphens between, those of 12 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"\p{L}{2,}+"

#: Different texts in which term and value must meet; copies of one text count once.
CONTEXTS = 3
#: Share of the texts with the term that also hold the value, and bits that the term tells about it.
SHARE, BITS = 0.5, 3.0


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once; inside a lambda, Spark would compute it for every element."""
    return F.transform(F.array(value), use)[0]


def before(numbers: Column, join, block: int = 256) -> Column:
    """For each element, ``join`` (a sum or a maximum) over all elements before it, 0 for the first.

    Blocks are joined as wholes first, so that the cost hardly grows faster than the array.
    """
    def running(items: Column, start: Column, total) -> Column:
        return F.aggregate(
            items, F.struct(start.alias("at"), F.array().cast("array<int>").alias("all")),
            lambda s, n: F.struct(join(s["at"], total(n)).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")))["all"]

    def blockwise(blocks: Column) -> Column:
        heads = running(blocks, F.lit(0), lambda b: F.aggregate(b, F.lit(0), join))
        return F.flatten(F.zip_with(blocks, heads, lambda b, head: running(b, head, lambda n: n)))

    return let(numbers, lambda all_: let(F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(all_) / block).cast("int") - 1, F.lit(0))),
        lambda k: F.slice(all_, k * block + 1, block)), blockwise))


def found(text: Column, pattern: Column | str, kind: str, sound) -> Column:
    """Array of (start, rank, end, kind, value) of each match for which ``sound`` holds, in code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    # One more piece lies between the matches than there are matches: the last has no value.
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def spans(pieces: Column) -> Column:
        sizes = F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))
        placed = F.zip_with(pieces, before(sizes, lambda a, b: a + b), lambda p, at: F.struct(
            (at + F.length(p["gap"])).alias("start"), p["value"].alias("value")))
        return F.transform(F.filter(placed, lambda m: m["value"].isNotNull() & sound(m["value"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
            (m["start"] + F.length(m["value"])).alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")))

    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    return F.when(F.regexp(text, pattern), let(pieces, spans)).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def patterns(text: Column) -> Column:
    """Spans of all four kinds, by start and then kind."""
    def byte(part: Column) -> Column:
        number = F.ltrim(part, F.lit("0"))
        return (F.length(number) <= 3) & (F.coalesce(number.try_cast("int"), F.lit(0)) <= 255)

    return F.array_sort(F.concat(
        found(text, EMAIL, "email", lambda v: F.lit(True)),
        found(text, IP, "ip", lambda v: F.forall(F.split(v, r"\."), byte)),
        found(text, CARD, "card", lambda v: F.call_function("luhn_check", digits(v))),
        found(text, PHONE, "phone", lambda v: F.length(digits(v)).between(9, 15))))


def terms_of(text: Column) -> Column:
    """The distinct terms of a text, its e-mail addresses left out; other values hold no letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.regexp_replace(text, EMAIL, " ")), F.lit(TERM), F.lit(0)))


def texts_together(item: str) -> list[Column]:
    """Number of the rows, each with another ``row_key``, and ``<item>_set``, which names the set of these keys."""
    part = lambda k: F.bit_xor(F.xxhash64("row_key", F.lit(k)))
    return [F.count("*").alias(f"n_{item}"), F.struct(part(0), part(1)).alias(f"{item}_set")]


def revealing(rows: DataFrame, holders: DataFrame) -> DataFrame:
    """``row_key, terms``: the terms of each of ``rows(row_key, text)`` that reveal a value somewhere.

    ``holders(row_key, copy, spans, terms)`` are the different rows with a value.  Terms that occur
    in the same of these texts are counted as one, and so are values, so that a
    directory's terms do not meet each of its values.
    """
    values = holders.select("row_key", "copy", F.explode(F.array_distinct("spans.value")).alias("value"))
    known = values.groupBy("value").agg(F.count_distinct("copy").alias("copies"), *texts_together("value")).where(
        F.col("copies") >= CONTEXTS)
    values = materialize(values.join(known, "value").groupBy("row_key", "copy").agg(
        F.collect_set(F.struct("value_set", "n_value")).alias("found"), F.max("n_value").alias("most")), "found")
    # A term is in at least as many texts as have it with some value: common words fall out before terms meet values.
    words = holders.select("row_key", F.explode("terms").alias("term"))
    least = words.groupBy("term").agg(*texts_together("term")).where(F.col("n_term") >= CONTEXTS).crossJoin(
        F.broadcast(values.agg(F.max("most").alias("top")))).where(F.col("top") >= SHARE * F.col("n_term")).drop("top")
    least = materialize(least, "near")
    sets = words.join(least, "term").select("row_key", "term_set", "n_term").distinct()
    near = sets.join(values, "row_key").select("row_key", "copy", "term_set", "n_term", F.explode(
        F.filter("found", lambda v: v["n_value"] >= SHARE * F.col("n_term"))).alias("v"))
    pairs = near.groupBy("term_set", "n_term", "v.value_set", "v.n_value").agg(
        F.count_distinct("copy").alias("contexts"), F.count("*").alias("both")).where(
        (F.col("contexts") >= CONTEXTS) & (F.col("both") >= SHARE * F.col("n_term")))
    pairs = materialize(pairs.drop("n_term").join(least.select("term", "term_set"), "term_set").select(
        "term", "both", "n_value").distinct(), "pairs")
    held = materialize(rows.select("row_key", F.explode(terms_of(F.col("text"))).alias("term")).join(
        pairs.select("term").distinct(), "term", "left_semi"), "terms")
    share = F.col("both") / F.col("n_all")
    strong = (pairs.join(held.groupBy("term").agg(F.count_distinct("row_key").alias("n_all")), "term")
              .crossJoin(F.broadcast(rows.agg(F.count("*").alias("n"))))
              .where((share >= SHARE) & (F.log2(share * F.col("n") / F.col("n_value")) >= BITS)))
    return held.join(strong.select("term").distinct(), "term", "left_semi").groupBy("row_key").agg(
        F.collect_set("term").alias("terms"))


def find(documents: DataFrame) -> DataFrame:
    """Adds ``base`` and ``spans`` to ``documents(doc_id, text, row)``: each text's personal data, without and with revealing terms.

    A span is (start, rank of its kind, end, kind, value), in code points.  NULL and empty
    texts have none; repeated rows are treated alike; a text of any length is searched as a whole.
    """
    key, text = F.xxhash64("doc_id", "text"), F.coalesce("text", F.lit(""))
    rows = documents.select(key.alias("row_key"), text.alias("text"))
    holders = materialize(rows.withColumn("spans", patterns(F.col("text"))).where(F.size("spans") > 0).select(
        "row_key", F.xxhash64("text").alias("copy"), "spans", terms_of(F.col("text")).alias("terms")), "holders")
    holders = holders.dropDuplicates(["row_key"])
    known = materialize(holders.select("row_key", F.col("spans").alias("base")).join(
        revealing(rows, holders), "row_key", "full"), "personal")
    known = known.withColumnRenamed("row_key", "known_key")
    none = F.array().cast(known.schema["base"].dataType)
    # Dealt by document at any size, so that no list of documents is held in one place.
    found_in = documents.join(known.hint("merge"), key == F.col("known_key"), "left").withColumn("base", F.coalesce("base", none))
    whole = F.concat(F.lit(r"(?<!\p{L})(?iu:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    extra = F.when(F.col("terms").isNotNull(), found(text, whole, "term", lambda v: F.lit(True)))
    return found_in.withColumn("spans", F.when(extra.isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", extra)))).drop("known_key", "terms")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report(documents: DataFrame) -> DataFrame:
    """``doc_id``, the number of values of each kind, a digest of their places, and all places."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find(documents.select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"), *map(count, KINDS[:4]),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def sanitised(documents: DataFrame) -> DataFrame:
    """``documents`` with every span replaced by its kind in angle brackets; other columns stay.

    Where spans overlap, the first stands for both.  ``n_chars`` is set anew if there is one.
    """
    text, block = F.coalesce("text", F.lit("")), 256

    def cleaned(parts: Column) -> Column:
        """The text up to the end of the last of ``parts``, cut out of the text once for many of them."""
        origin = F.get(parts, F.lit(0))["at"]
        return let(F.substring(text, origin + 1, F.array_max(F.transform(parts, lambda m: m["start"])) - origin), lambda near: F.array_join(F.transform(
            parts, lambda m: F.when(m["start"] < m["at"], "").otherwise(F.concat(
                F.substring(near, m["at"] - origin + 1, m["start"] - m["at"]), F.lit("<"), m["kind"], F.lit(">")))), ""))

    # Each span with the place up to which the spans before it reach.
    placed = F.zip_with("spans", before(F.col("spans.end"), lambda a, b: F.greatest(a, b)), lambda m, at: F.struct(
        at.alias("at"), m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind")))
    clean = F.concat(
        let(placed, lambda all_: F.array_join(F.transform(
            F.sequence(F.lit(0), F.ceil(F.size(all_) / block).cast("int") - 1),
            lambda k: cleaned(F.slice(all_, k * block + 1, block))), "")),
        F.substring(text, F.array_max("spans.end") + 1, F.length(text)))
    out = find(documents.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")))
    changed = F.size("spans") > 0
    clean = F.when(changed, clean).otherwise(F.col("text"))
    new = {"text": clean}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(changed, F.length(clean)).otherwise(F.col("row.n_chars")).cast(documents.schema["n_chars"].dataType)
    return out.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns))
