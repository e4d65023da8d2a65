"""Credentials in texts: long mixed strings and announced values, judged by a random forest.

Any long run of letters and digits is a candidate, and so is a run of any length that is assigned to a
credential's name. This finds every format and many false positives. A random forest trained on labelled findings removes those by the candidate's length, its changes between
kinds of characters, how much of it is made of ordinary words, and the path and words around it. Candidates,
features, training and scoring all run in the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmigrate.session import stage_table

#: What stands between a name and the value assigned to it.
ASSIGNMENT = "[=:][=:>\\s\"'`\\\\]*"
#: Whole runs of 16 characters or more, and those of any length after an assignment, with it.
RUN = f"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{{16,}}+|{ASSIGNMENT}+[A-Za-z0-9_+/-]++"
#: Characters of text kept on either side of a candidate.
AROUND = 32
#: Words that announce a credential.
NAMES = "(?i)(passw|pwd|secret|token|api.?key|access.?key|auth|credential|private)"
#: Labelled findings the forest is trained on, chosen by a hash, and the words it knows from around them.
TRAINING_FINDINGS, KNOWN_WORDS = 8_000, 300


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (from 0), ``candidate``, ``before`` and ``after`` of every candidate at each of its places.

    A candidate has 16 characters or more and a digit among them, or is assigned to a name that announces a
    credential. It ends at the first character that is no letter, digit or one of ``_+/-``.
    """
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(RUN), F.lit(0)).alias("runs"))
    lengths = F.zip_with(F.split("text", RUN), "runs", lambda gap, run: F.length(gap) + F.length(run))
    ends = F.aggregate(lengths, F.array(F.lit(0)), lambda ends, n: F.array_append(ends, F.element_at(ends, -1) + n))

    def place(run: Column, end: Column) -> Column:
        value = F.regexp_replace(run, f"^{ASSIGNMENT}", "")
        return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))

    def around(c: Column) -> Column:
        start, end = c["start"], c["end"]
        return F.struct(start.alias("start"), c["value"].alias("candidate"),
                        F.substring("text", F.greatest(start - AROUND, F.lit(0)) + 1, F.least(start, F.lit(AROUND))).alias("before"),
                        F.substring("text", end + 1, F.lit(AROUND)).alias("after"))

    def wanted(c: Column) -> Column:
        long = (F.length(c["candidate"]) >= 16) & c["candidate"].rlike("[0-9]")
        return long | c["candidate"].rlike("[A-Za-z0-9]") & c["before"].rlike(f"{ASSIGNMENT}$") & c["before"].rlike(NAMES)

    placed = F.transform(F.zip_with("runs", F.slice(ends, F.lit(2), F.size("runs")), place), around)
    placed = F.when(F.size("runs") > 0, F.filter(placed, wanted))
    # An inner explode would be given a filter that finds all candidates a second time.
    return found.select("doc_id", F.explode_outer(placed).alias("c")).where("c is not null").select("doc_id", "c.*")


def _share(of: str, pattern: str) -> Column:
    """How much of a column's characters match a pattern."""
    return 1 - F.length(F.regexp_replace(of, pattern, "")) / F.greatest(F.length(of), F.lit(1))


def features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add the forest's features to candidates with their surroundings; a null counts as empty text."""
    known = "(?i)(" + "|".join(words or ["\\z"]) + ")"
    columns = {
        "f_length": F.length("candidate").cast("double"),
        "f_digits": _share("candidate", "[0-9]"),
        "f_capitals": _share("candidate", "[A-Z]"),
        "f_changes": F.length(F.regexp_replace("candidate", "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+", "x")) / F.length("candidate"),
        "f_hexadecimal": _share("candidate", "[0-9a-f]"),
        "f_words": _share("candidate", known),
        "f_path": F.length(F.regexp_replace("candidate", "[^/_-]", "")) + F.col("before").rlike("[/.]$").cast("int"),
        "f_assigned": F.col("before").rlike(f"{ASSIGNMENT}$").cast("int"),
        "f_named": F.col("before").rlike(NAMES).cast("int"),
        "f_quoted": (F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).cast("int"),
    }
    found = found.fillna("", ["candidate", "before", "after"])
    return found.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in columns.items()})


class SecretModel:
    """A trained forest with the words it knows; without a forest it finds nothing."""

    def __init__(self, words: list[str], forest: PipelineModel | None):
        self.words, self.forest = words, forest


def train(findings: DataFrame) -> SecretModel:
    """Train on labelled findings: ``candidate``, ``before``, ``after`` and ``label`` (1 for a credential).

    At most ``TRAINING_FINDINGS`` are used; rows without a candidate or label are left out. If all that are left have
    one label, or none is left, there is nothing to tell apart and the model finds nothing.
    """
    chosen = stage_table(findings.select("candidate", "before", "after", F.col("label").cast("double")).dropna(subset=["candidate", "label"]) \
        .distinct().orderBy(F.xxhash64("candidate", "before"), "label").limit(TRAINING_FINDINGS), "secret_findings")
    if chosen.select("label").distinct().count() < 2:
        return SecretModel([], None)
    near = F.split(F.concat_ws(" ", "before", "after"), "[^A-Za-z]+")
    words = chosen.select(F.explode(near).alias("word")).select(F.lower("word").alias("word")).where("length(word) between 3 and 12") \
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).collect()
    words = sorted((r.word for r in words), key=lambda w: (-len(w), w))
    rows = features(chosen, words)
    inputs = [c for c in rows.columns if c.startswith("f_")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=11, featureSubsetStrategy="sqrt")
    return SecretModel(words, PipelineModel([assembler, forest.fit(assembler.transform(rows))]))


def judge_candidates(found: DataFrame, model: SecretModel, least: float = 0.5) -> DataFrame:
    """The candidates that the forest holds for credentials; see ``scan_secrets``."""
    found = features(found, model.words)
    judged = found.withColumn("probability", F.lit(0.0)).where("false") if model.forest is None else \
        model.forest.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= least) \
        .select("doc_id", "start", F.length("candidate").alias("length"), F.substring("candidate", 1, 4).alias("shown"), "probability")


def scan_secrets(docs: DataFrame, model: SecretModel, least: float = 0.5) -> DataFrame:
    """Credentials in every whole text.

    Returns ``doc_id``, ``start``, ``length`` (characters), ``shown`` (its first four characters) and
    ``probability`` of each candidate that the forest holds for a credential. Null and empty texts have none; rows
    that repeat an id are scanned one by one. Other columns are not read. To train on the same documents, write
    their ``candidates`` once and pass them to ``judge_candidates``.
    """
    return judge_candidates(candidates(docs), model, least)
