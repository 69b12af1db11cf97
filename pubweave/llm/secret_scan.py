"""Secret scanning with a random forest that removes false findings.

Long strings with digits are candidates, and so is every value assigned to a name for secrets.  Each is described by its length, the kinds of character
changes inside it, how much of it dictionary words cover, the path it was found under and the words
before it.  A random forest trained on labelled findings decides which candidates are secrets.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubweave.llm.columns import let, words
from pubweave.runtime import new_output_dir

CANDIDATE = r"[A-Za-z0-9][A-Za-z0-9_+/.@-]{14,}[A-Za-z0-9]=*"
#: Words that name a secret when they stand before one; authors, secretaries and tokenizers do not.
NAMES = r"(?i)(token(?!i)|secret(?!ar)|passw(or)?d|pwd|api.?key|access.?key|private.?key|credential|auth(?!or(?!i)))"
#: A name for secrets with an equals sign or colon after it, where a type or quotation marks may stand between.
ASSIGNED_NAME = (
    rf"(?<![\w.-])(?=[\w.-]*?{NAMES})[\w.-]++(?: key[\w.-]*+)?[\"'`\\\])]*+[ \t]*+"
    r"(?::[ \t]*+[\w.]++[ \t]++(?==[ \t]*+[\"'`]))?+[=:]++>?+"
)
OPENING = ASSIGNED_NAME + r"[ \t]*+(?:\\*+[\"'`])?+"
#: Where a value without quotation marks ends: at closing marks, or where the next parameter or field begins.
BARE_END = r"[\"'`\\,;.)\]}>]++(?:[ \t-\r:]|$)|[\"'`][,;)\]}]|[,;&][\w.-]++[\"']?[=:]"
#: A value of any length and characters on the line of its name; a further assigned name inside it begins a new one.
ASSIGNMENT = OPENING + "(?:" + "|".join([
    rf"(?<=\\\")(?:(?!{ASSIGNED_NAME})[^\"\\\r\n])++",
    *[rf"(?<=(?<!\\){q})(?:(?!{ASSIGNED_NAME})(?:[^{q}\\\r\n]|\\[^\r\n]))++" for q in "\"'`"],
    rf"(?<![\"'`])(?:(?!{ASSIGNED_NAME}|{BARE_END})[^ \t-\r])++",
]) + ")"
#: Secrets that are masked wherever they stand; others, such as a single word, only after their name.
DISTINCTIVE = r"(?s)^(?:(?=.*[0-9])(?=.*[A-Za-z]).{6}|.{16})"
#: Parts of paths that hold examples, tests or checksums more often than live secrets.
EXAMPLE_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?/|\.lock|checksum)"
FEATURES = [
    "length", "digit_share", "upper_share", "hex_only", "class_changes", "vowel_share", "distinct_chars",
    "dictionary_share", "marks", "example_path", "named_before", "assigned",
]
FINDING = ["doc_id", "path", "finding", "before"]


def strings_in_word(word: Column, near: Column) -> Column:
    """Every match of ``CANDIDATE`` with a digit in a word, as ``finding``, line feed, ``before``."""
    pieces = F.split(F.regexp_replace(word, f"({CANDIDATE})", " $1 "), " ")  # matches have odd places; words hold no spaces
    return let(pieces, lambda p: F.array_compact(F.transform(p, lambda piece, k: F.when(
        (k % 2 == 1) & piece.rlike("[0-9]"),
        F.concat(piece, F.lit("\n"), F.when(k == 1, F.concat_ws(" ", near, p[0])).otherwise(F.concat(F.get(p, k - 2), F.get(p, k - 1)))),
    ))))


def assigned_values(text: Column) -> Column:
    """Every value assigned to a name for secrets, as ``finding``, line feed, ``before``, but for matches of ``CANDIDATE``."""
    found = F.transform(F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(0)), lambda a: let(
        F.regexp_extract(a, "^" + OPENING, 0),
        lambda name: let(F.substr(a, F.length(name) + 1), lambda value: F.when(
            ~(value.rlike(f"^{CANDIDATE}$") & value.rlike("[0-9]")), F.concat(value, F.lit("\n"), name)
        )),
    ))
    return F.array_compact(F.coalesce(found, F.array().cast("array<string>")))


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every string of 16 or more characters with a digit and every value assigned to a name for secrets.

    Returns ``doc_id, path, finding, before``, once per document and context.  For assigned values, ``before``
    is the text from the name to the value.  For the first long string in a word, ``before`` holds the two words
    before it and what stands before it in its own word; for later ones, the string before it and what lies
    between, so that it stays short in long words.  Whole texts are read; null texts have no candidates.
    """
    found = let(words(F.col(text)), lambda all_words: F.flatten(F.array_compact(F.transform(
        all_words,
        lambda w, i: F.when(
            (F.length(w) >= 16) & w.rlike("[0-9]") & w.rlike(CANDIDATE),
            strings_in_word(w, F.concat_ws(" ", F.get(all_words, i - 2), F.get(all_words, i - 1))),
        ),
    ))))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col(path).alias("path"), F.explode(F.array_distinct(F.concat(found, assigned_values(F.col(text))))).alias("c")
    )
    finding = F.substring_index("c", "\n", 1)
    return rows.select("doc_id", "path", finding.alias("finding"), F.substr("c", F.length(finding) + 2).alias("before"))


def common_words(docs: DataFrame, text: str = "text", min_count: int = 20) -> DataFrame:
    """A dictionary from the corpus itself: words of 3 to 20 letters a-z that occur ``min_count`` times."""
    return (
        docs.select(F.explode(words(F.lower(text))).alias("word"))
        .groupBy("word").count().where((F.col("count") >= min_count) & F.col("word").rlike("^[a-z]{3,20}$"))
        .select("word")
    )


def describe(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES`` to findings; their other columns stay."""
    text = F.col("finding")
    size = F.length(text)
    runs = findings.select("finding").distinct().withColumn(
        "word", F.explode(F.regexp_extract_all(F.lower("finding"), F.lit("([a-z]{3,})"), F.lit(1)))
    )
    covered = runs.join(dictionary.distinct(), "word").groupBy("finding").agg(F.sum(F.length("word")).alias("__covered"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    changes = count("[0-9](?=[A-Za-z])") + count("[A-Za-z](?=[0-9])") + count("[a-z](?=[A-Z])") + count("[A-Z](?=[a-z])")
    before = F.coalesce("before", F.lit(""))
    return findings.join(covered, "finding", "left").withColumns({
        "length": size.cast("double"),
        "digit_share": count("[0-9]") / size,
        "upper_share": count("[A-Z]") / size,
        "hex_only": text.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "class_changes": changes / size,
        "vowel_share": count("[AEIOUaeiou]") / size,
        "distinct_chars": F.size(F.array_distinct(F.split(text, ""))).cast("double"),
        "dictionary_share": F.coalesce(F.col("__covered"), F.lit(0)) / size,
        "marks": count("[/.@_-]").cast("double"),
        "example_path": F.coalesce(F.col("path").rlike(EXAMPLE_PATHS), F.lit(False)).cast("double"),
        "named_before": before.rlike(NAMES).cast("double"),
        "assigned": before.rlike("[=:][^A-Za-z0-9]*$").cast("double"),
    }).drop("__covered")


def label_clear_cases(described: DataFrame) -> DataFrame:
    """Labels for findings that need no model, for use where nobody has labelled any.

    1: a mixed string of letters and digits, or 8 or more characters without any dictionary word, that is
    assigned to a name for secrets.  0: numbers, mail
    addresses, file names and strings mostly made of dictionary words, unless such a name is given a word
    with digits, as in many passwords.  Others get no row.
    """
    mixed = (F.col("digit_share") > 0.1) & (F.col("digit_share") < 0.95) & (F.col("marks") <= 2)
    given = (F.col("named_before") == 1) & (F.col("assigned") == 1)
    worded = (F.col("dictionary_share") > 0.5) & ~(given & mixed & (F.col("marks") == 0))
    plain = (F.col("digit_share") >= 0.95) | F.col("finding").contains("@") | worded
    wordless = (F.col("dictionary_share") == 0) & F.col("finding").rlike("^[!-~]{8,}$") & (F.col("marks") <= 2)
    label = F.when(given & (mixed | wordless) & ~plain, 1.0).when(plain, 0.0)
    return described.withColumn("label", label).where("label is not null")


def score_findings(
    described: DataFrame, labelled: DataFrame, max_labelled: int = 20_000, trees: int = 20, depth: int = 6, seed: int = 7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``is_secret`` (score of 0.5 or more) to described findings.

    ``labelled`` has ``FEATURES`` and ``label`` (0 or 1).  The forest is fitted on at most
    ``max_labelled`` distinct labelled findings, chosen by hash; every finding is scored.  With labels of one
    kind only, or none, every score is that label, or 0.
    """
    sample = labelled.select(*FEATURES, "label").distinct().orderBy(F.xxhash64(*FEATURES), *FEATURES, "label").limit(max_labelled)
    path = new_output_dir(described.sparkSession, "labelled-findings")
    sample.write.parquet(path)
    sample = described.sparkSession.read.parquet(path)
    kinds = [row["label"] for row in sample.select("label").distinct().orderBy("label").limit(3).collect()]
    if len(kinds) < 2:
        scored = described.withColumn("score", F.lit(float(kinds[0]) if kinds else 0.0))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="__features")
        forest = RandomForestClassifier(
            featuresCol="__features", labelCol="label", probabilityCol="__probability", predictionCol="__prediction",
            rawPredictionCol="__raw", numTrees=trees, maxDepth=depth, seed=seed,
        ).fit(assembler.transform(sample))
        scored = forest.transform(assembler.transform(described)).withColumn(
            "score", vector_to_array("__probability")[1]
        ).drop("__features", "__probability", "__prediction", "__raw")
    return scored.withColumn("is_secret", F.col("score") >= 0.5)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text", path: str = "source") -> DataFrame:
    """All findings in ``docs``: ``doc_id, path, finding, before``, features, ``score`` and ``is_secret``.

    ``labelled`` holds labelled findings (``finding, before, path, label``); without it the clear cases
    among the findings train the forest.  A table without candidates gives an empty result.
    """
    spark = docs.sparkSession
    found_dir, words_dir, described_dir = (new_output_dir(spark, x) for x in ("findings", "dictionary", "described"))
    find_candidates(docs, text=text, path=path).write.parquet(found_dir)
    common_words(docs, text).write.parquet(words_dir)
    dictionary = spark.read.parquet(words_dir)
    describe(spark.read.parquet(found_dir), dictionary).write.parquet(described_dir)
    described = spark.read.parquet(described_dir)
    known = label_clear_cases(described) if labelled is None else describe(labelled, dictionary)
    return score_findings(described, known)


def mask_secrets(docs: DataFrame, findings: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every finding that is a secret replaced by ``mask``; all rows and columns stay.

    Short secrets without both letters and digits are replaced only after the name they are assigned to.
    """
    name = F.when(F.col("finding").rlike(DISTINCTIVE), "").otherwise(F.coalesce("before", F.lit("")))
    secrets = findings.where("is_secret").groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_set(F.struct(F.concat(name, "finding").alias("s"), name.alias("name"))).alias("__set")
    ).withColumn("__set", F.reverse(F.sort_array(F.transform("__set", lambda s: F.struct(F.length(s["s"]), s["s"].alias("s"), s["name"].alias("name"))))))
    masked = F.aggregate("__set", F.col(text), lambda t, s: F.replace(t, s["s"], F.concat(s["name"], F.lit(mask))))
    joined = docs.join(secrets, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    return joined.withColumn(text, F.when(F.col("__set").isNull(), F.col(text)).otherwise(masked)).select(*docs.columns)
