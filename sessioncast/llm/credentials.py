"""Finds credentials in texts; a random forest removes the false positives.

Long runs of characters and all values assigned to a credential's name are candidates. Each is described by its length, the changes between kinds
of characters, how much of it dictionary words cover, whether it belongs to a path, and the words
around it. Everything runs as DataFrame expressions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.sources.tables import job_dir

#: Names that people give to credentials; not the beginnings of "author" or "tokens".
CREDENTIAL_NAMES = r"(?i:password|passwd|pwd|secret|token|api_?key|access_?key|auth)(?![a-z]|OR|S)"
#: Beginnings that issuers give to their keys.
ISSUERS = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-)"
#: A key file's block as a whole, and a signed or encrypted web token with all its parts.
BLOCK = r"-----BEGIN [A-Z0-9 ]++-----[^-]*+(?:-[^-]++){0,9}+-----END [A-Z0-9 ]++-----"
WEB_TOKEN = r"(?<![A-Za-z0-9+/_-])eyJ[A-Za-z0-9_-]{8,}+(?:\.{1,2}[A-Za-z0-9_-]++){1,4}+"
ISSUED = rf"^(?:{ISSUERS}[A-Za-z0-9_-]{{12,}}$|eyJ[A-Za-z0-9_-]+\.|-----BEGIN [A-Z0-9 ]*PRIVATE KEY)"
#: Parts of a path that look like words.
SEGMENT = r"(?<![^/])(?:[A-Za-z][a-z]{2,}|[A-Z]{3,})(?:[_-][A-Za-z0-9]++)*+[0-9]{0,4}+(?![^/])"
#: Unbroken runs of 16 characters or more that hold a digit or an issuer's beginning, or only capitals.
RUN = rf"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*+[0-9]|{ISSUERS})[A-Za-z0-9+/_-]{{16,}}+|[A-Z]{{16,}}+(?![A-Za-z0-9+/_-]))"
#: A name that contains one of a credential, up to where its value begins.
LEAD = (
    rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]*?{CREDENTIAL_NAMES})[A-Za-z0-9+/_-]++[\"'\]]{{0,2}}+[ \t]*+(?:=>|:=|={{1,3}}+|:)[ \t]*+"
    r"(?:(?i:bearer|basic)[ \t]++)?+"
)
#: What stands in quotes, or else up to white space without closing punctuation.
VALUE = (
    r"""(?:"(?!")[^"\\\n]*+(?:\\.[^"\\\n]*+){0,50}+"|'(?!')[^'\\\n]*+(?:\\.[^'\\\n]*+){0,50}+'"""
    r"""|["']?[^\s"']\S*?(?=[.,;)\]}>"']{0,3}+(?:\s|$)))"""
)
KEY = f"{BLOCK}|{WEB_TOKEN}|{RUN}"
CANDIDATE = rf"{LEAD}(?![\"']?-----BEGIN ){VALUE}|{KEY}"
CONTEXT = 80
FEATURES = ("length", "changes", "covered", "digits", "capitals", "in_path", "named", "assigned", "quoted", "issued")


def occurrences(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``: its ``start`` (in characters, from 0), what was ``found``, and the text ``before`` and ``after`` it."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    between = F.transform(F.split(text, pattern, -1), lambda part: F.struct(F.length(part).alias("n"), F.left(part, F.lit(CONTEXT)).alias("head"), F.right(part, F.lit(CONTEXT)).alias("tail")))
    lengths = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda match, part: part["n"] + F.length(match))
    # Each end is the last one plus what lies between, so a start is its end less the match.
    ends = F.aggregate(lengths, F.array(F.lit(0)), lambda ends, n: F.concat(ends, F.array(F.element_at(ends, -1) + n)))
    parts = F.arrays_zip(found.alias("found"), F.slice(ends, 2, F.size(found)).alias("end"), F.slice(between, 1, F.size(found)).alias("left"), F.slice(between, 2, F.size(found)).alias("right"))
    return F.transform(parts, lambda part: F.struct((part["end"] - F.length(part["found"])).alias("start"), part["found"].alias("found"), part["left"]["tail"].alias("before"), part["right"]["head"].alias("after")))


def find_candidates(docs: DataFrame) -> DataFrame:
    """doc_id, start (in characters, from 0), candidate, and the text ``before`` and ``after`` it.

    Candidates are long runs, whole key blocks and web tokens, and all values assigned to a credential's name. A run inside a value is
    one of its own only if the value has several words.
    """
    matches = docs.where(F.col("text").rlike(CANDIDATE)).select(F.col("doc_id").cast("long"), F.explode(occurrences(F.col("text"), CANDIDATE)).alias("match"))
    matches = matches.select("doc_id", "match.*")
    match = F.col("found")
    lead = F.regexp_extract(match, f"^{LEAD}(?=.)", 0)
    value = F.substr(match, F.length(lead) + 1)
    opened = value.rlike("^[\"']").cast("int")
    closed = value.rlike("(?s)^([\"']).*\\1$").cast("int")
    matches = matches.withColumns({"_at": F.length(lead) + opened, "_value": F.substring(value, opened + 1, F.length(value) - opened - closed)})
    whole = F.array(F.struct(F.col("_at").alias("at"), F.col("_value").alias("candidate")))
    runs = F.transform(occurrences(match, KEY), lambda run: F.struct(run["start"].alias("at"), run["found"].alias("candidate")))
    runs = F.filter(runs, lambda run: (run["at"] < F.col("_at")) | F.col("_value").rlike(r"\s"))
    found = matches.select("*", F.explode(F.when(F.col("_at") > 0, F.concat(runs, whole)).otherwise(whole)).alias("one")).select("*", "one.*")
    before = F.concat("before", F.left(match, F.col("at")))
    after = F.concat(F.substr(match, F.col("at") + F.length("candidate") + 1), F.col("after"))
    return found.select("doc_id", (F.col("start") + F.col("at")).alias("start"), "candidate", F.right(before, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"))


def common_words(candidates: DataFrame, n: int = 500) -> list[str]:
    """The words of three letters or more that most often surround candidates."""
    words = F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"(?<!\p{L})\p{L}{3,}+"), 0))
    counted = candidates.select(words.alias("word")).groupBy("word").count()
    return [row["word"] for row in counted.orderBy(F.desc("count"), "word").limit(n).collect()]


def describe(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Adds the features of the forest."""
    text, n = F.col("candidate"), F.length("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "9")

    def share(pattern: str, column: Column = text) -> Column:
        return 1 - F.length(F.regexp_replace(column, pattern, "")) / n

    words = "|".join(sorted(dictionary, key=lambda word: (-len(word), word)))
    before = F.col("before")
    return candidates.withColumns({
        "length": n.cast("double"),
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / n,
        "covered": share(words, F.lower(text)) if words else F.lit(0.0),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "in_path": (F.size(F.regexp_extract_all(text, F.lit(SEGMENT), 0)) >= 2).cast("double"),
        "named": before.rlike(CREDENTIAL_NAMES + r"[A-Za-z0-9+/_-]*+\W*(?i:bearer|basic)?\W*$").cast("double"),
        "assigned": before.rlike(r"(?:[=:]|=>)\s*(?:(?i:bearer|basic)\s+)?[\"']?$").cast("double"),
        "quoted": before.rlike("[\"']$").cast("double"),
        "issued": text.rlike(ISSUED).cast("double"),
    })


def label_clear_cases(described: DataFrame) -> DataFrame:
    """Labelled findings for a corpus without any: ``label`` is 1 for keys in an issuer's format and
    values assigned to a credential's name, 0 for plain numbers, words and paths, else null. Common words
    after such a name ("password: required") are harmless without quotes and unclear in quotes."""
    value, wordy = (F.col("named") == 1) & (F.col("assigned") == 1), F.col("covered") > 0.6
    secret = (F.col("issued") == 1) | (value & ~wordy)
    harmless = (F.col("digits") == 1) | (wordy & ~(value & (F.col("quoted") == 1))) | (F.col("in_path") == 1) | ((F.col("digits") == 0) & ~value) | F.col("candidate").startswith("-----BEGIN")
    return described.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def with_bare_keys(described: DataFrame) -> DataFrame:
    """``described`` with the keys among the labelled secrets once more, as if nothing stood around them.

    From these the forest learns to know a key without a name. Only runs that mix capitals, small letters
    and digits count: digests and plain identifiers look like the other keys.
    """
    mixed = F.col("candidate").rlike(r"^(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=[^0-9]*[0-9])[A-Za-z0-9+/_=-]{16,}$")
    bare = described.where((F.col("label") == 1) & mixed).withColumns(dict.fromkeys(("named", "assigned", "quoted"), F.lit(0.0)))
    return described.unionByName(bare)


def fit_forest(labelled: DataFrame, trees: int = 20, depth: int = 5) -> RandomForestClassificationModel | None:
    """A forest from described findings with ``label`` 0 or 1; none if a label is missing altogether."""
    labelled = labelled.where("label is not null").select(*FEATURES, F.col("label").cast("double"))
    if labelled.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(assembled)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate of the whole texts with ``score`` and ``is_secret``.

    ``labelled`` holds findings judged by people: candidate, before, after and label. Without it, the
    clear cases of ``docs`` teach the forest. If only one label is known, the clear cases decide
    and the rest score 0.5. Null and empty texts have no candidates; repeated rows are scanned each.
    """
    table = job_dir(docs.sparkSession, "secret_candidates", fresh=True)
    find_candidates(docs).write.parquet(table)
    candidates = docs.sparkSession.read.parquet(table)
    dictionary = common_words(candidates)
    described = label_clear_cases(describe(candidates, dictionary))
    forest = fit_forest(with_bare_keys(described) if labelled is None else describe(labelled, dictionary))
    if forest is None:
        scored = described.withColumn("score", F.coalesce("label", F.lit(0.5)))
    else:
        assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)
        scored = forest.transform(assembled).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", F.length("candidate").alias("length"), "candidate", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, findings: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; all other text and columns stay.

    Secrets of 16 characters or more go wherever the document repeats them. Shorter ones may be
    parts of other words and go only where they were found.
    """
    span = F.struct("start", (-F.col("length")).alias("order"), "candidate")
    found = findings.where("is_secret").groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set(span)).alias("_secrets"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left")
    text = F.col("text")

    def cut(done: Column, secret: Column) -> Column:
        size = F.length(secret["candidate"])
        # Rows that share a doc_id may have different texts.
        here = (secret["start"] >= done["at"]) & (F.substring(text, secret["start"] + 1, size) == secret["candidate"])
        longer = F.concat(done["clean"], F.substring(text, done["at"] + 1, secret["start"] - done["at"]), F.lit(mark))
        return F.when(here, F.struct((secret["start"] + size).alias("at"), longer.alias("clean"))).otherwise(done)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("clean"))
    clean = F.aggregate("_secrets", start, cut, lambda done: F.concat(done["clean"], F.substr(text, done["at"] + 1)))
    repeated = F.filter("_secrets", lambda secret: secret["order"] <= -16)
    repeated = F.sort_array(F.array_distinct(F.transform(repeated, lambda secret: F.struct(secret["order"], secret["candidate"]))))
    clean = F.aggregate(repeated, clean, lambda text, secret: F.replace(text, secret["candidate"], F.lit(mark)))
    return joined.withColumn("text", F.coalesce(clean, "text")).select(docs.columns)
