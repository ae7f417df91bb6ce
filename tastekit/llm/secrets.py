"""Secrets in texts, with a random forest that removes false findings.

Everything runs as DataFrame expressions and ``pyspark.ml``. Each long run of
credential characters is a candidate. The forest judges it by its length, the
changes between kinds of characters, how much of it dictionary words cover,
whether it looks like a path, and the words next to it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.runtime import materialize, read_table

SHORTEST = 16
LABELLED_EACH = 20_000
TREES = 40
DEPTH = 7

_CHARACTER = "[A-Za-z0-9+/_.~-]"
# Group 1 is what stands before a run of credential characters, from the run before it; group 2 is the run. '=' belongs to
# it as padding, also between parts that a dot joins. A run that '=' assigns something to is a name and stays in group 1.
CANDIDATE = (
    rf"(?s)\G(.*?)(?<!{_CHARACTER})((?=[A-Za-z0-9+/=_.~-]{{{SHORTEST}}})"
    rf"(?:{_CHARACTER}++|=++(?=[.~]))++(?!=++[\"'`]?{_CHARACTER})=*+)"
)
# names that a program gives to credentials
CREDENTIAL_WORDS = "token|secret|passw|pwd|apikey|api_key|api-key|auth|bearer|credential|private|access_key|signature"
# names of long values that are public
PUBLIC_WORDS = ["commit", "checksum", "sha256", "digest", "revision", "etag", "uuid", "build"]
# frequent English words and word parts, and words of program text
DICTIONARY = (
    "the and that with this from have which their other about there would these people into could time than only "
    "some make over such because first most also after where through between being under while should "
    "tion ment able ness ing ous ive ent ion est ers ted ter ate all are not was for you but his her she has had one our "
    "out day get him how man new now old see two way who did its let put say too use test example sample default config "
    "string value number index table file path name user data list item type code page image static public version "
    "http https www com org net html json class function return import package module library source build release "
    "der die das und ein ich ist von mit sch ung heit keit que les des est pour dans une aux los las del por con para"
).split()

FEATURES = [
    "length", "digits", "capitals", "changes", "distinct", "consonants", "dictionary", "slashes", "dots", "at_sign",
    "credential_name", "public_name", "assigned", "quoted",
]


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate of a text, with the place of its word among the words and the word's neighbours.

    ``name`` is what stands before the candidate: for the first one in a word
    the three words before and the start of its word, for later ones all from
    the start of the candidate before, which may be the name of a value.
    Null and empty texts have none. Only ``doc_id`` and ``text`` are read.
    """

    def word(i: Column) -> Column:
        return F.coalesce(F.get("words", i), F.lit(""))

    long = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.length(F.get("words", i)) >= SHORTEST)
    found = F.transform(
        long,
        lambda i: F.struct(
            i.alias("place"), word(i).alias("word"), F.concat_ws(" ", word(i - 3), word(i - 2), word(i - 1)).alias("before"), word(i + 1).alias("after")
        ),
    )
    return (
        docs.where("text is not null")
        .select("doc_id", F.split("text", r"\s+").alias("words"))
        .select("doc_id", F.inline(found))
        .withColumns({"values": F.regexp_extract_all("word", F.lit(CANDIDATE), 2), "leads": F.regexp_extract_all("word", F.lit(CANDIDATE), 1)})
        .withColumn("earlier", F.concat(F.array(F.concat("before", F.lit(" "))), "values"))
        .select("doc_id", "place", "word", "before", "after", F.inline(F.arrays_zip("values", "leads", "earlier")))
        .where("values is not null")
        .select("doc_id", "place", "word", "before", "after", F.col("values").alias("value"), F.lower(F.concat("earlier", "leads")).alias("name"))
    )


def _share(pattern: str, text: Column) -> Column:
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def describe_candidates(candidates: DataFrame) -> DataFrame:
    """Add the forest's features to candidates with ``value``, ``word`` and ``name``."""
    v, low = F.col("value"), F.lower("value")
    runs = v
    for kind, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^a-zA-Z0-9]+", "-")):
        runs = F.regexp_replace(runs, kind, mark)
    dictionary = "|".join(sorted(set(DICTIONARY), key=lambda w: (-len(w), w)))

    def flag(c: Column) -> Column:
        return c.cast("double")

    return candidates.withColumns(
        {
            "length": F.length(v).cast("double"),
            "digits": _share("[0-9]", v),
            "capitals": _share("[A-Z]", v),
            "changes": (F.length(runs) - 1) / (F.length(v) - 1),
            "distinct": F.size(F.array_distinct(F.split(v, ""))) / F.length(v),
            "consonants": _share("[bcdfghjklmnpqrstvwxz]{4,}", low),
            "dictionary": _share(dictionary, low),
            "slashes": F.length(v) - F.length(F.replace(v, F.lit("/"), F.lit(""))).cast("double"),
            "dots": F.length(v) - F.length(F.replace(v, F.lit("."), F.lit(""))).cast("double"),
            "at_sign": flag(F.contains("word", F.lit("@"))),
            "credential_name": flag(F.col("name").rlike(CREDENTIAL_WORDS)),
            "public_name": flag(F.col("name").rlike("|".join(PUBLIC_WORDS))),
            "assigned": flag(F.col("name").rlike("[=:]")),
            "quoted": flag(F.col("word").rlike("[\"'`]")),
        }
    )


def labelled_findings(candidates: DataFrame) -> DataFrame:
    """Findings with ``label`` 1 for secrets and 0 for others, for when no reviewed ones are at hand.

    A random-looking value that is assigned to a credential's name counts as a
    secret. Every other candidate without such a name is a false finding, and
    so is each secret's value when it stands next to a public name instead.
    At most ``LABELLED_EACH`` of each kind are taken, by a hash of the value.
    """
    random = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]") & ~F.col("value").rlike(r"[/.@]")
    named = F.col("name").rlike(CREDENTIAL_WORDS)

    def some(rows: DataFrame) -> DataFrame:
        return rows.orderBy(F.xxhash64("value"), "value").limit(LABELLED_EACH)

    distinct = candidates.select("value", "word", "name").distinct()
    secrets = materialize(some(distinct.where(random & named & F.col("name").rlike("[=:]"))), "labelled-secrets")
    public = F.get(F.array(*map(F.lit, PUBLIC_WORDS)), F.pmod(F.xxhash64("value"), F.lit(len(PUBLIC_WORDS))).cast("int"))
    as_public = secrets.select("value", F.col("value").alias("word"), F.concat(public, F.lit(" ")).alias("name"))
    others = some(distinct.where(~named))
    return secrets.withColumn("label", F.lit(1.0)).unionByName(as_public.unionByName(others).withColumn("label", F.lit(0.0)))


def judge_candidates(candidates: DataFrame, findings: DataFrame) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to candidates, by a forest trained on labelled ``findings``.

    Without findings of both kinds nothing is called a secret.
    """
    if findings.select("label").distinct().count() < 2:
        return candidates.withColumns({"probability": F.lit(0.0), "is_secret": F.lit(False)})
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="sqrt", probabilityCol="chances")
    model = forest.fit(vectors.transform(describe_candidates(findings)).select("features", "label"))
    judged = model.transform(vectors.transform(describe_candidates(candidates)))
    probability = vector_to_array("chances")[1]
    return judged.select(*candidates.columns, probability.alias("probability"), (probability >= 0.5).alias("is_secret"))


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """All candidates in ``docs`` with the forest's judgement; ``findings`` default to those the texts show."""
    candidates = materialize(find_candidates(docs), "secret-candidates")
    return judge_candidates(candidates, findings if findings is not None else labelled_findings(candidates))


def mask_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """Replace every secret in the texts of ``docs`` by ``mask``; all rows and columns stay.

    Longer secrets go first, as a shorter one may be a part of them.
    """
    value = F.struct(F.length("value").alias("length"), "value")
    values = find_secrets(docs).where("is_secret").groupBy("doc_id").agg(F.sort_array(F.collect_set(value), asc=False).alias("found_values"))
    masked = F.aggregate("found_values", F.col("text"), lambda text, found: F.replace(text, found["value"], F.lit(mask)))
    return docs.join(materialize(values, "secret-values"), "doc_id", "left").select(
        *[F.coalesce(masked, "text").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every candidate in all documents; the value itself is shown by its digest and first characters only."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "place", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("preview"), F.length("value").alias("value_length"),
        F.sha2("value", 256).alias("value_digest"), "probability", "is_secret",
    )
