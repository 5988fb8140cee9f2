"""Secrets in texts: a pattern finds candidates, a random forest removes the false positives.

Candidates are long unbroken runs of key-like characters, and whatever is assigned to a name such as
``password``, short values and punctuation included.  The forest judges each by its length,
the changes between kinds of characters, how much of it dictionary words cover, the words before it
and the path of the document.  All steps are DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.session import cut_lineage

KEY = r"\w+/\-"
NAMED = "(?i:token(?!i)|secret(?!ar)|passw|passphrase|pwd|api.?key|access.?key|private.?key|auth(?!or(?!i))|credential)"
DIGEST = "(?i:sha1|sha256|md5|checksum|digest|commit|revision|uuid|etag)"


def _name(words: str) -> str:
    """A name with one of the words in it that is given a value."""
    return rf"[{KEY}.]{{1,64}}+(?=[\"'`]?\s{{0,3}}[=:])(?<=(?:{words})[{KEY}.]{{0,40}})"


# After a name such as ``password``: a quoted text, or all up to a space, the next name or closing signs.
_QUOTED = "|".join(rf"(?<={q})(?=[^{q}\n]{{4}})[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+" for q in "\"'`")
_INNER = r"[^\s\"'`.,;&<)}\]]*+"
_END = r"[.,;&<)}\]]*+(?:[\s\"'`]|$)|</|[,;&][\w.-]+[\"'`]?\s?[=:]"
_VALUE = rf"{_QUOTED}|(?<![\"'`])(?=[^\s\"'`]{{4}}){_INNER}(?:(?!{_END})[.,;&<)}}\]]{_INNER})*+"
_ASSIGNED = rf"((?:[{KEY}]{{1,15}}+[^{KEY}=:]{{1,6}}+)?{_name(NAMED)}[\"'`]?\s{{0,3}}(?:=>|:=|[=:])\s{{0,3}}(?:(?i:bearer|basic)\s+)?[\"'`]?+)(?![A-Za-z]+[^{KEY}]{{1,6}}[{KEY}]{{16}})({_VALUE})"
# Anywhere else: a run of 16 key-like characters or more that is no name itself, after up to two words.
_ANY_NAME = _name(f"{NAMED}|{DIGEST}")
_RUN = rf"((?:(?:[{KEY}]{{1,15}}+|{_ANY_NAME})[^{KEY}]{{1,6}}+){{0,2}})(?=[{KEY}]{{16}})(?!{_ANY_NAME})([{KEY}]++(?:={{1,2}}(?![\"'`]?[{KEY}]))?)"
# Groups 1 and 3 hold the text before a candidate, 2 and 4 the candidate.
_FINDING = rf"(?<![{KEY}])(?:{_ASSIGNED}|{_RUN})"
SAMPLE_PATH = "(?i)(test|example|sample|fixture|mock|doc)"
MASK = "[secret]"
# The forest is fitted on at most this many labelled findings of each kind, picked by hash.
TRAINING_ROWS = 20_000
FEATURES = [
    "length", "changes", "digits", "capitals", "covered", "longest_letters", "named", "digest_named", "assigned", "quoted",
    "signs", "sample_path", "path_depth",
]


def _runs(text: Column) -> Column:
    """The text with each run of digits, small letters, capitals and signs cut to one character."""
    for kind, sign in (("[0-9]+", "0"), ("[a-z]+", "a"), ("[A-Z]+", "A"), ("[^0-9a-zA-Z]+", "-")):
        text = F.regexp_replace(text, kind, sign)
    return text


def dictionary(docs: DataFrame, min_documents: int = 3) -> DataFrame:
    """Words (``word``) of 3 to 20 letters that at least ``min_documents`` documents use, in lower case."""
    words = F.array_distinct(F.split(F.lower("text"), "[^a-z]+"))
    return docs.select(F.explode(words).alias("word")).where(F.length("word").between(3, 20)).groupBy("word").count().where(F.col("count") >= min_documents).select("word")


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """All distinct candidates of each document, with the text before them.

    Columns: ``doc_id``, ``path``, ``secret`` and ``before``.  Null and empty texts have none.
    """
    found = docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_FINDING), 0))).alias("match"))
    before, secret = (F.concat(*[F.regexp_extract("match", _FINDING, k) for k in groups]) for groups in ((1, 3), (2, 4)))
    return found.select("doc_id", "path", secret.alias("secret"), before.alias("before")).where("secret != ''")


def describe(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Add the features of the forest; ``words`` is the dictionary."""
    parts = candidates.select("secret").distinct().select("secret", F.explode(F.split(F.lower("secret"), "[^a-z]+")).alias("word"))
    covered = parts.join(words, "word").groupBy("secret").agg(F.sum(F.length("word")).alias("letters"))
    size = F.length("secret")
    shares = {
        "length": size,
        "changes": F.length(_runs(F.col("secret"))) - 1,
        "digits": F.length(F.regexp_replace("secret", "[^0-9]", "")) / size,
        "capitals": F.length(F.regexp_replace("secret", "[^A-Z]", "")) / size,
        "signs": F.length(F.regexp_replace("secret", "[A-Za-z0-9]", "")) / size,
        "covered": F.coalesce("letters", F.lit(0)) / size,
        "longest_letters": F.array_max(F.transform(F.split("secret", "[^A-Za-z]+"), F.length)) / size,
        "named": F.col("before").rlike(NAMED),
        "digest_named": F.col("before").rlike(DIGEST),
        "assigned": F.col("before").rlike("[=:]"),
        "quoted": F.col("before").rlike("[\"'`]$"),
        "sample_path": F.col("path").rlike(SAMPLE_PATH),
        "path_depth": F.size(F.split("path", "/")),
    }
    return candidates.join(covered, "secret", "left").select("doc_id", "path", "secret", "before", *[v.cast("double").alias(k) for k, v in shares.items()])


def label_findings(findings: DataFrame) -> DataFrame:
    """Label (``is_secret``) the findings that are clear by themselves, and leave out the others.

    A secret is assigned to a name such as ``token`` and mixes letters and digits.  Plain words,
    digests by name and values with hardly any different characters are none.  Unquoted values with
    brackets may be code and stay open, as do values without digits but with punctuation.  These labels stand in
    for reviewed findings where a team has none yet.
    """
    few = F.size(F.array_distinct(F.split("secret", ""))) < F.least(F.lit(8.0), F.col("length") / 2)
    code = (F.col("quoted") == 0) & F.col("secret").rlike(r"[(\[{$]")
    plain = (F.col("digits") == 0) & ~F.col("secret").rlike(r"[^\w+/=\-]")
    mixed = (F.col("digits") > 0.1) & (F.col("digits") < 1) & ~few
    yes = (F.col("named") == 1) & (F.col("assigned") == 1) & mixed & ~code
    no = few | plain | ((F.col("digest_named") == 1) & (F.col("named") == 0))
    return findings.withColumn("is_secret", F.when(yes, True).when(no, False)).where("is_secret is not null")


def train_forest(labelled: DataFrame) -> PipelineModel | None:
    """Fit the forest on labelled findings; None if they are not of both kinds."""
    by_hash = [F.xxhash64("secret", "before", "path"), "secret", "before", "path", "doc_id"]
    rows = [labelled.where(F.col("is_secret") == kind).orderBy(*by_hash).limit(TRAINING_ROWS) for kind in (True, False)]
    sample = cut_lineage(rows[0].union(rows[1]).select(*FEATURES, F.col("is_secret").cast("double").alias("label")))
    if sample.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=11, featureSubsetStrategy="sqrt")
    return PipelineModel([assembler, forest.fit(assembler.transform(sample))])


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source", least: float = 0.5) -> DataFrame:
    """The secrets of all documents: ``doc_id``, ``path``, ``secret``, ``before`` and ``probability``.

    ``labelled`` holds reviewed findings (``path``, ``secret``, ``before``, ``is_secret``); without
    it the forest learns from the findings that are clear by themselves.  If these are all of one
    kind, that kind holds for every candidate; with none at all nothing is reported.  Null and empty
    texts hold no secrets, repeated rows report theirs once, a null path is an empty one.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col(path).cast("string").alias("path"))
    words = cut_lineage(dictionary(texts))
    findings = cut_lineage(describe(find_candidates(texts, "path").distinct(), words))
    if labelled is None:
        known = label_findings(findings)
    else:
        known = describe(labelled.withColumn("doc_id", F.lit(0)), words).join(labelled.select("path", "secret", "before", "is_secret"), ["path", "secret", "before"])
    forest = train_forest(known)
    if forest is None:
        kind = known.select(F.coalesce(F.max(F.col("is_secret").cast("double")), F.lit(0.0))).first()[0]
        judged = findings.withColumn("chance", F.lit(kind))
    else:
        judged = forest.transform(findings).withColumn("chance", vector_to_array("probability")[1]).drop("probability")
    return judged.where(F.col("chance") >= least).select("doc_id", "path", "secret", "before", F.col("chance").alias("probability"))


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the table has it in any case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mask_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs`` with every secret found in a document replaced in its text by ``[secret]``.

    Secrets of fewer than 16 characters are left alone inside longer words and numbers.
    """
    # The longest first, so that a secret inside another leaves nothing behind.
    longest = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("secret").alias("n"), "secret"))))
    owner, hidden = (free_name(docs, name) for name in ("owner", "hidden"))
    found = secrets.groupBy(F.col("doc_id").alias(owner)).agg(longest.alias(hidden))

    def mask(text: Column, x: Column) -> Column:
        literal = F.replace(x["secret"], F.lit(r"\E"), F.lit(r"\E\\E\Q"))
        alone = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), literal, F.lit(r"\E(?![A-Za-z0-9])"))
        return F.when(x["n"] < 16, F.regexp_replace(text, alone, F.lit(MASK))).otherwise(F.replace(text, x["secret"], F.lit(MASK)))

    masked = F.aggregate(F.coalesce(hidden, F.array().cast(found.schema[hidden].dataType)), F.col("text"), mask)
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col(owner)), "left")
    return joined.select(*[masked.alias("text") if c == "text" else docs[c] for c in docs.columns])
