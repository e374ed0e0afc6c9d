"""Quality rules for documents, with boilerplate found by how many documents share a line.

Everything here is DataFrame expressions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.llm.storage import stored

#: ASCII white space; words are what lies between it.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: The low bits of a sorted window hold its position in the text.
PLACE_BITS = 28


def score_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_documents: int = 20,
    min_share: float = 0.005,
    min_left: float = 0.3,
) -> DataFrame:
    """Measure every document and say whether it is worth keeping.

    Returns one row per input row: the identifier, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and
    ``kept``.  A document fails the base rules with fewer than ``min_words``
    words, or when more than ``max_repeat_percent`` of them stand in repeated
    windows of three.  Others are rejected when less than ``min_left`` of their
    words are left after the lines that :func:`common_lines` names are removed.

    A null text has no words.  A null host is a host of its own.  Repeated rows
    get a row each.  Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"), F.col(text_column).alias("text")
    ).withColumn("digest", F.xxhash64("host", "text"))
    lines = stored(document_lines(rows), "lines")
    common = common_lines(lines, min_documents, min_share)
    removed = (
        lines.join(
            common.withColumnsRenamed({"host": "common_host", "line": "common_line"}),
            F.col("host").eqNullSafe(F.col("common_host")) & (F.col("line") == F.col("common_line")),
            "left_semi",
        )
        .groupBy("id", "digest", "at")  # rows that are equal give the same lines again
        .agg(F.first("words").alias("words"))
        .groupBy(F.col("id").alias("removed_id"), F.col("digest").alias("removed_digest"))
        .agg(F.sum("words").alias("removed"))
    )
    measured = base_measures(rows)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    same = F.col("id").eqNullSafe(F.col("removed_id")) & (F.col("digest") == F.col("removed_digest"))
    return measured.join(removed, same, "left").select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= min_left * F.col("n_words"))).alias("kept"),
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


# -- lines that many documents share ---------------------------------------------


def document_lines(rows: DataFrame) -> DataFrame:
    """Every line that has a word: its document and host, a hash of its normalised text and its number of words.

    Normalising lower-cases a line and takes each run of white space and digits
    as one space.
    """
    normal = lambda line: F.trim(F.regexp_replace(F.lower(line), r"[\s\d]+", " "))
    line = lambda text: F.struct(F.xxhash64(normal(text)).alias("line"), F.size(_words(text)).alias("words"))
    parsed = rows.select("id", "digest", "host", F.transform(F.split("text", "\n"), line).alias("lines"))
    return (
        parsed.select("id", "digest", "host", F.posexplode("lines").alias("at", "one"))
        .select("id", "digest", "host", "at", "one.line", "one.words")
        .where("words > 0")
    )


def common_lines(lines: DataFrame, min_documents: int = 20, min_share: float = 0.005) -> DataFrame:
    """Lines that more documents of a host have than the limits allow, as ``host, line``.

    The limits are a number of documents and a share of the host's documents.
    Documents with the same text count once: copies are no boilerplate.
    """
    spread = lines.select("host", "line", "digest").distinct().groupBy("host", "line").agg(F.count("*").alias("documents"))
    hosts = lines.select("host", "digest").distinct().groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("all"))
    return (
        spread.where(F.col("documents") > min_documents)
        .join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
        .where(F.col("documents") > min_share * F.col("all"))
        .select("host", "line")
    )


# -- measures of one document ----------------------------------------------------


def base_measures(rows: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols, repeated lines and repeated word windows of each text."""
    text = F.coalesce("text", F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = rows.select("id", "digest", text.alias("text"), _words(text).alias("words"), with_word.alias("lines"))
    hashed = split.select(
        "id",
        "digest",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            "words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
        ).alias("windows"),
    )
    # The last two positions have no whole window.
    whole = hashed.withColumn("windows", F.slice("windows", 1, F.greatest(F.size("windows") - 2, F.lit(0))))
    return whole.withColumn("n_repeat_words", _repeat_words()).drop("windows")


def _repeat_words() -> Column:
    """Words in windows found twice or more, from the column ``windows`` of hashes by position.

    The windows are sorted with their positions in the low bits, so equal ones
    become neighbours; the few that seem equal are sorted again by the whole hash.
    """
    place = lambda key: key.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    keys = F.array_sort(
        F.transform("windows", lambda window, i: F.shiftleft(window, PLACE_BITS).bitwiseOR(i.cast("long")))
    )
    alike = lambda a, b: F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)
    whole = lambda key: F.struct(F.get("windows", place(key)).alias("window"), place(key).alias("at"))
    seeming = F.array_sort(F.transform(_with_neighbour(keys, alike), whole))
    equal = lambda a, b: a["window"] == b["window"]
    places = F.array_sort(F.transform(_with_neighbour(seeming, equal), lambda one: one["at"]))
    new_words = lambda at, i, all_places: F.least(F.lit(3), F.coalesce(F.get(all_places, i + 1) - at, F.lit(3)))
    covered = _let(places, lambda some: F.transform(some, lambda at, i: new_words(at, i, some)))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)


def _with_neighbour(keys: Column, alike) -> Column:
    """The keys that are alike with the one before or after."""
    return _let(
        keys,
        lambda some: F.filter(
            some, lambda key, i: alike(key, F.get(some, i - 1)) | alike(key, F.get(some, i + 1))
        ),
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
