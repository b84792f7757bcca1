"""Keep or reject documents by their text and by what their site is like.

A logistic regression over words and the text's shape gives each document's own
evidence. The evidence of all documents is summed up by host and by section of a
host; rates of sparse sections shrink towards their host's and those of sparse
hosts towards the global rate (a beta prior at each level, its strength fitted to
the spread between groups). A document's posterior joins its evidence with the
rate of its section.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import WORD_PATTERN, documents, stored
from kiln.sources.tables import load_table

#: Labelled documents used to fit the classifier at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Words the classifier knows: the most frequent ones that are in enough training documents.
VOCABULARY, LEAST_DOCUMENTS = 10_000, 8
REGULARIZATION = 0.001
#: Posterior from which a document is kept.
KEEP_FROM = 0.5
#: One document's evidence counts for no more than this many nats.
MAX_EVIDENCE = 10.0
SHAPE = ["symbols", "capitals", "repeats", "word_length"]


def _with_features(docs: DataFrame) -> DataFrame:
    """Add the distinct ``words`` and the shape of ``text``."""
    text = F.col("text")
    chars, n_words = F.length(text) + 1, F.regexp_count(text, F.lit(WORD_PATTERN)) + 1
    return docs.withColumns(
        {
            "words": F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))),
            "symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / chars,
            "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
            "repeats": F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)")) / n_words,
            "word_length": F.least(chars / n_words, F.lit(30.0)),
        }
    )


def fit_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit on ``text`` and ``good`` (0 or 1); the rows should be bounded, see ``TRAINING_ROWS``.

    If no word is in ``LEAST_DOCUMENTS`` texts, only the shape of the texts counts.
    """
    training = stored(_with_features(labelled).select("words", *SHAPE, "good"), "training")
    common = training.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") >= LEAST_DOCUMENTS)
    words = [CountVectorizer(inputCol="words", outputCol="counts", binary=True, vocabSize=VOCABULARY, minDF=LEAST_DOCUMENTS)]
    if common.isEmpty():
        words = []
    stages = [
        *words,
        VectorAssembler(inputCols=["counts"] * len(words) + SHAPE, outputCol="features"),
        LogisticRegression(labelCol="good", regParam=REGULARIZATION, elasticNetParam=1.0, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(training)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, parent: str, name: str) -> DataFrame:
    """Add ``name``: each group's rate (``good`` of ``n``), shrunk towards the column ``parent``.

    The prior's strength follows from how much more the rates differ from their
    parents than counts of their size would by chance.
    """
    p, n = F.col(parent), F.col("n")
    excess = F.sum(n * ((F.col("good") / n - p) ** 2) - p * (1 - p))
    spread = groups.agg((excess / F.sum("n")).alias("between"), F.avg(p * (1 - p)).alias("within")).first()
    between = max(spread["between"] or 0.0, 1e-6)
    strength = max(1.0, (spread["within"] or 0.0) / between - 1)
    return groups.withColumn(name, (F.col("good") + strength * p) / (n + strength))


def site_rates(scores: DataFrame) -> DataFrame:
    """``host``, ``section`` and ``rate``, the posterior share of good documents of each section.

    ``scores`` has ``host``, ``section`` and ``good``, each document's own probability.
    """
    sections = stored(scores.groupBy("host", "section").agg(F.sum("good").alias("good"), F.count("*").cast("double").alias("n")), "sections")
    hosts = sections.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = sections.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0]
    hosts = _shrunk(hosts.withColumn("all", F.lit(total if total is not None else 0.5)), "all", "host_rate")
    return _shrunk(sections.join(hosts.select("host", "host_rate"), "host"), "host_rate", "rate").select("host", "section", "rate")


def score_quality(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", section_col: str = "lang"
) -> DataFrame:
    """Quality of every row: ``id_col``, ``evidence`` (nats), ``site_rate`` and ``quality``, the posterior.

    ``labelled`` has ``text`` and ``good`` (0 or 1). If it lacks either kind, nothing
    can be learnt: there is no evidence, and all rates are one half. Null hosts
    and sections form groups of their own. Null and blank texts have quality 0.
    Repeated rows are scored each, rows with a null id too. An empty table gives no rows.
    """
    if labelled.select("good").distinct().count() < 2:
        blank = ~F.coalesce(text_col, F.lit("")).rlike(WORD_PATTERN)
        return docs.select(id_col, F.lit(0.0).alias("evidence"), F.lit(0.5).alias("site_rate"), F.when(blank, 0.0).otherwise(0.5).alias("quality"))
    model = fit_classifier(labelled)
    prior = labelled.agg((F.sum("good") + 1) / (F.count("*") + 2)).first()[0]
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(section_col).cast("string"), F.lit("")).alias("section"),
    )
    raw = vector_to_array("rawPrediction")[1]
    limit = F.lit(MAX_EVIDENCE)
    scores = model.transform(_with_features(rows)).select(
        "id",
        "host",
        "section",
        F.greatest(-limit, F.least(limit, raw - _logit(F.lit(prior)))).alias("evidence"),
        vector_to_array("probability")[1].alias("good"),
        (~F.col("text").rlike(WORD_PATTERN)).alias("blank"),
    )
    scores = stored(scores, "quality")
    posterior = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("rate")))))
    return scores.join(site_rates(scores), ["host", "section"]).select(
        F.col("id").alias(id_col),
        "evidence",
        F.col("rate").alias("site_rate"),
        F.when(F.col("blank"), 0.0).otherwise(posterior).alias("quality"),
    )


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``good`` of at most ``TRAINING_ROWS`` documents; good ones are of quality and not toxic."""
    usable = labels.where("doc_id is not null and quality is not null and toxic is not null")
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    chosen = usable.select("doc_id", good.alias("good")).orderBy(F.xxhash64("doc_id"), "good").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "good"), "labelled")  # TRAINING_ROWS ids at most


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that are worth keeping, with their quality."""
    docs = documents(spark, folder)
    return score_quality(docs, training_texts(docs, load_table(spark, folder, "labels"))).where(F.col("quality") >= KEEP_FROM)
