"""Find personal data in texts, and words that give it away.

Patterns find the protected entities: mail and network addresses, card and phone
numbers.  The words of the same texts are weighed by how much they reveal: a word
that the corpus shows almost only in texts with one and the same entity discloses
it as much as the entity's own text.  Such words are generalised, or removed if
they disclose all, wherever they stand.  Everything here is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.session import run_folder

#: What is looked for, by kind, in the order of kinds.  Equal to the plain patterns on the right, but each run of
#: characters is tried once: a match begins where the last one ended or where no earlier character could begin it.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ of twelve digits or more
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters that a text must hold for a pattern to match at all.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

TERM = "term"
#: Texts are compared by so many of their words, those with the smallest hashes; copies share most of them.
SKETCH, COPY = 32, 0.6

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
_WORD = r"\p{L}{3,}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digit sum is divisible by ten after doubling every second digit from the right."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(numbers, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            "^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": digits.between(12, 19) & _luhn(_digits(value)),
        "phone": digits.between(9, 15),
    }[kind]


def _matches(text: Column, pattern: str | Column) -> Column:
    """Start, end and value of all matches: their places follow from the lengths of the text between them."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    sizes = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("gap")))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))
    return F.aggregate(sizes, none, lambda done, m: F.struct(
        (done["at"] + m["gap"] + F.length(m["value"])).alias("at"),
        F.concat(done["found"], F.array(F.struct(
            (done["at"] + m["gap"]).alias("start"), (done["at"] + m["gap"] + F.length(m["value"])).alias("end"),
            m["value"].alias("value")))).alias("found")), lambda done: done["found"])


def _found(text: Column, kind: str, rank: int) -> Column:
    """The entities of one kind; matches that fail its check are dropped."""
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(m["start"], F.lit(rank), m["end"], F.lit(kind), m["value"]))
    possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9][ -]?[0-9]")
    return F.when(possible, spans.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def entities(text: Column) -> Column:
    """All protected entities in a text, by start, then by kind: array of start, rank, end (exclusive), kind, value."""
    return F.array_sort(F.concat(*(_found(text, kind, rank) for rank, kind in enumerate(PATTERNS))))


def _without_entities(text: Column, spans: Column) -> Column:
    """The text with spaces in place of its entities, so that all else keeps its place."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    cut = F.aggregate(spans, start, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.concat(done["out"], F.array(
            F.substring(text, done["at"] + 1, s["start"] - done["at"]),
            F.repeat(F.lit(" "), s["end"] - F.greatest(done["at"], s["start"])))).alias("out")))
    return F.concat(F.array_join(cut["out"], ""), F.substring(text, cut["at"] + 1, F.length(text)))


def _with_different_texts(rows: DataFrame, keys: list[str], support: int) -> DataFrame:
    """The keys that stand in ``support`` texts of which none is a copy, or nearly one, of another."""
    for _ in range(support - 1):  # each time one text and its copies are left out
        first = rows.groupBy(*keys).agg(F.min_by("sketch", "text_key").alias("first"))
        alike = F.size(F.array_intersect("sketch", "first")) >= COPY * F.greatest(F.size("sketch"), F.size("first"))
        rows = rows.join(first, keys).where(~alike).drop("first")
    return rows.select(*keys).distinct()


def disclosing_terms(docs: DataFrame, text: str = "text", support: int = 3, generalise: float = 0.9,
                     remove: float = 0.98) -> DataFrame:
    """The words that give an entity away: ``text_key`` (hash of the text) and ``terms``, what replaces each word.

    How much of an entity's information a term discloses is their pointwise
    mutual information over the entity's own, counted over whole texts: 1 if the
    term stands in no text without the entity.  Terms from ``generalise`` on are
    replaced by ``<TERM>``, from ``remove`` on by nothing, in all texts that have
    them.  Term and entity must share ``support`` different texts, so that a text
    that is copied many times, with small changes or without, proves nothing.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "disclosure")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        """Written, so that its size is known when Spark chooses how to join it."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(text).alias("text")).where("text is not null").withColumn("text_key", F.xxhash64("text"))
    words = texts.select("text_key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)))).alias("word"))
    words = words.withColumn("term", F.lower("word"))

    found = texts.select("text", "text_key", entities(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    holding = stored("holding", found.select(
        "text_key", F.array_distinct(F.transform("spans", lambda s: s["value"])).alias("entities"),
        F.array_distinct(F.transform(F.regexp_extract_all(_without_entities(F.col("text"), F.col("spans")), F.lit(_WORD), F.lit(0)),
                                     F.lower)).alias("terms")))
    held = holding.select("text_key", F.explode("entities").alias("entity"), F.slice(
        F.sort_array(F.transform("terms", lambda term: F.hash(term))), 1, SKETCH).alias("sketch"))
    # An entity that all texts have holds no information.
    holders = held.groupBy("entity").agg(F.countDistinct("text_key").alias("holders")).crossJoin(
        F.broadcast(texts.agg(F.count("*").alias("n")))).where((F.col("holders") >= support) & (F.col("holders") < F.col("n")))
    held = stored("held", held.join(stored("holders", holders), "entity").dropDuplicates(["text_key", "entity"]))
    held = stored("weighed", held.join(_with_different_texts(held, ["entity"], support), "entity", "left_semi"))

    beside = stored("beside", holding.join(held.select("text_key").distinct(), "text_key", "left_semi").select(
        "text_key", F.explode("terms").alias("term")).distinct())
    possible = stored("possible", beside.groupBy("term").agg(F.count("*").alias("shared")).where(F.col("shared") >= support).select("term"))
    spread = words.join(possible, "term").groupBy("term").agg(F.countDistinct("text_key").alias("texts"))
    # A term in more texts than this can't reach the share, even if it stands in all texts with the entity.
    most = F.col("holders") * F.pow(F.col("n") / F.col("holders"), F.lit(1 - generalise)) + 1
    together = beside.join(spread, "term").join(held.drop("sketch").withColumn("most", most), "text_key").where(
        F.col("texts") <= F.col("most")).groupBy("entity", "term", "texts", "holders", "n").agg(F.count("*").alias("shared"))
    information = F.log2(F.col("n") / F.col("holders"))
    mutual = F.log2(F.least(F.col("shared") / F.col("texts"), F.lit(1.0)) * F.col("n") / F.col("holders"))
    telling = stored("telling", together.where(F.col("shared") >= support).select(
        "entity", "term", (mutual / information).alias("share")).where(F.col("share") >= generalise))
    shared = stored("shared", beside.join(telling, "term").join(held.select("text_key", "entity", "sketch"), ["text_key", "entity"]))
    value = F.when(F.max("share") >= remove, "").otherwise("<TERM>")
    terms = stored("terms", telling.join(_with_different_texts(shared, ["entity", "term"], support), ["entity", "term"], "left_semi")
                   .groupBy("term").agg(value.alias("value")))
    return words.join(terms, "term").groupBy("text_key").agg(
        F.map_from_entries(F.collect_set(F.struct("word", "value"))).alias("terms"))


def _placed(text: Column, terms: Column) -> Column:
    """A span for every place where one of the terms stands as a whole word."""
    whole = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys(terms), "|"), F.lit(r")(?!\p{L})"))
    return F.transform(_matches(text, whole), lambda m: F.struct(
        m["start"], F.lit(len(PATTERNS)), m["end"], F.lit(TERM), terms[m["value"]])).cast(_SPANS)


def with_spans(docs: DataFrame, text: str = "text", spans: str = "spans", **thresholds) -> DataFrame:
    """Adds ``spans``: entities and disclosing terms by start, then kind; a null text has none. All rows stay."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "disclosing-terms")
    disclosing_terms(docs, text, **thresholds).write.parquet(folder)
    terms = spark.read.parquet(folder).withColumnsRenamed({"text_key": "_text_key", "terms": "_terms"})
    base = F.coalesce(entities(F.col(text)), F.array().cast(_SPANS))
    joined = docs.withColumn(spans, base).join(terms, F.xxhash64(F.col(text)) == F.col("_text_key"), "left")
    placed = _placed(_without_entities(F.col(text), F.col(spans)), F.col("_terms"))
    both = F.when(F.col("_terms").isNull(), F.col(spans)).otherwise(F.array_sort(F.concat(spans, placed)))
    return joined.withColumn(spans, both).drop("_text_key", "_terms")


def _replaced(text: Column, spans: Column) -> Column:
    """The text with placeholders; where spans overlap, the first one's stands for all."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    cut = F.aggregate(spans, start, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] >= done["at"], F.concat(done["out"], F.array(
            F.substring(text, done["at"] + 1, s["start"] - done["at"]),
            F.when(s["kind"] == TERM, s["value"]).otherwise(F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))))
        .otherwise(done["out"]).alias("out")))
    return F.concat(F.array_join(cut["out"], ""), F.substring(text, cut["at"] + 1, F.length(text)))


def sanitised(docs: DataFrame, text: str = "text", length: str = "n_chars", **thresholds) -> DataFrame:
    """The same rows and columns with ``<EMAIL>``, ``<IP>``, ``<CARD>`` and ``<PHONE>`` for personal data.

    Disclosing terms become ``<TERM>`` or go.  A column named ``length`` gets the
    new number of characters.  Null and empty texts stay as they are.
    """
    spans = "_personal_data"
    found = with_spans(docs, text, spans, **thresholds).withColumn(
        text, F.when(F.size(spans) > 0, _replaced(F.col(text), F.col(spans))).otherwise(F.col(text)))
    if length in docs.columns:
        found = found.withColumn(length, F.length(text).cast(docs.schema[length].dataType))
    return found.select(*docs.columns)
