"""Language of documents from their text, declared language, address and host.

Each source of evidence gives a probability for every language, and Bayes' rule
multiplies them.  All counts behind them come from grouped aggregations over
the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlab.llm.words import LOWER, blocks
from rfmlab.session import materialize

_SLOTS = 1 << 15
_SKIP = np.zeros(256, bool)
_SKIP[[*range(65), *range(91, 97), *range(123, 128)]] = True


def trigrams(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Slots of letter trigrams and each one's text, with the first text's index and the number of texts, by groups of texts.

    Digits, punctuation and white space all count as a gap; trigrams of gaps only are left out.
    """
    for first, data, ends in blocks(texts, 1 << 17):
        letters = np.where(_SKIP[data], 0, LOWER[data]).astype(np.uint32)
        codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:] if len(letters) > 2 else np.zeros(0, np.uint32)
        at = np.flatnonzero(letters[1:-1]) if len(codes) else np.zeros(0, np.int64)
        slots = codes[at] * np.uint32(2654435761) >> np.uint32(17)
        yield slots.astype(np.int64), np.searchsorted(ends, at + 1), first, len(ends)


def count_trigrams(texts: DataFrame) -> DataFrame:
    """Trigram counts (``slot``, ``n``) by declared language, of ``text`` and ``declared``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for declared, own in batch.groupby("declared")["text"]:
                counts = sums.setdefault(declared, np.zeros(_SLOTS, np.int64))
                for slots, *_ in trigrams(own):
                    counts += np.bincount(slots, minlength=_SLOTS)
        for declared, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"declared": declared, "slot": at, "n": counts[at]})

    return texts.select("text", "declared").mapInPandas(counted, "declared string, slot int, n long").groupBy("declared", "slot").agg(F.sum("n").alias("n"))


def text_evidence(texts: Iterable[str | None], table: np.ndarray, trust: float) -> np.ndarray:
    """Log-likelihood of each text by language, and whether any letters were found in the last column.

    ``table`` has a row of log-probabilities for each slot.  Neighbouring
    trigrams repeat each other's evidence, so a text counts for ``trust``
    independent ones at most, however long it is.
    """
    out = [np.zeros((0, table.shape[1] + 1))]
    for slots, text_of, _, n in trigrams(texts):
        found = np.bincount(text_of, minlength=n)
        sums = np.stack([np.bincount(text_of, column[slots], n) for column in table.T], axis=1)
        weight = trust / (trust + found)
        out.append(np.column_stack([sums * weight[:, None], found]))
    return np.concatenate(out)


def _best(scores: Column, languages: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, languages)), F.array_position(scores, F.array_max(scores)).cast("int"))


def with_language(
    documents: DataFrame, declared: Column, host: Column, min_documents: int = 5, min_posterior: float = 0.5, trust: float = 40.0, weight: float = 20.0
) -> DataFrame:
    """Add ``language``, ``posterior`` and ``accepted`` to documents with a ``text``.

    ``declared`` is the language a document's markup names, ``host`` where it
    comes from (a host name, or any name of a source).  Languages are those
    declared by ``min_documents`` documents at least; their trigram frequencies
    are learned from the documents that declare them.  A rarer declaration
    stands, with a null posterior, if the text fits all learned languages worse
    than evenly spread trigrams would.  How reliable
    declarations and address suffixes are, and which languages a host carries,
    is counted from the languages that the texts alone suggest; a host's shares
    lean on those of its suffix, and these on those of the corpus, by
    ``weight`` documents.

    A document is rejected if its text has no letters or if no language reaches
    ``min_posterior``.  Null declarations, hosts and texts give no evidence.
    Rows and other columns stay; input columns with the new names are replaced.
    """
    new = ("language", "posterior", "accepted")
    rows = documents.select(*(c for c in documents.columns if c not in new), F.lower(declared).alias("_declared"), F.lower(host).alias("_host"))
    rows = rows.withColumn("_suffix", F.regexp_extract(F.coalesce("_host", F.lit("")), r"\.([^.]+)$", 1))
    named = rows.where("_declared IS NOT NULL").groupBy("_declared").count()
    most = named.agg(F.max("count")).first()[0] or 0
    # A corpus too small for that learns from what it has.
    languages = sorted(r[0] for r in named.where(F.col("count") >= min(min_documents, most)).collect())
    if not languages:
        return rows.select(*(c for c in rows.columns if not c.startswith("_")), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("posterior"), F.lit(False).alias("accepted"))

    counts = np.full((_SLOTS, len(languages)), 0.5)
    learned = count_trigrams(rows.select("text", F.col("_declared").alias("declared")).where(F.col("declared").isin(languages))).toPandas()
    counts[learned["slot"], learned["declared"].map(languages.index).astype(int)] += learned["n"]
    table = np.log(counts / counts.sum(axis=0))

    @F.pandas_udf("array<double>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(text_evidence(texts, table, trust)))

    k = len(languages)
    scored = rows.withColumn("_text", evidence("text"))
    heard = F.slice("_text", 1, k)
    guesses = materialize(
        scored.where(F.element_at("_text", -1) > 0)
        .select("_declared", "_host", "_suffix", _best(heard, languages).alias("guess"))
        .groupBy("_declared", "_host", "_suffix", "guess").agg(F.count("*").alias("n")), "language-guesses"
    )
    overall = {r.guess: r.n for r in guesses.groupBy("guess").agg(F.sum("n").alias("n")).collect()}
    shares = np.array([overall.get(name, 0) + 1.0 for name in languages])
    shares /= shares.sum()

    def counted(key: str) -> DataFrame:
        """For each key, how many documents of each language."""
        return guesses.groupBy(key).agg(F.array(*(F.sum(F.when(F.col("guess") == name, F.col("n")).otherwise(0)).cast("double") for name in languages)).alias("n"))

    def smoothed(wider: Column) -> Column:
        everything = F.aggregate("n", F.lit(0.0), lambda a, x: a + x)
        return F.zip_with("n", wider, lambda n, p: (n + weight * p) / (everything + weight))

    whole = F.array(*map(F.lit, shares.tolist()))
    by_suffix = counted("_suffix").select("_suffix", smoothed(whole).alias("_suffix_shares"))
    parents = guesses.where("_host IS NOT NULL").select("_host", "_suffix").distinct().join(by_suffix, "_suffix")
    by_host = counted("_host").join(parents, "_host").select("_host", smoothed(F.col("_suffix_shares")).alias("_prior"))
    # P(declared | language), up to a factor that is the same for all languages.
    by_declared = counted("_declared").where("_declared IS NOT NULL").select(
        "_declared", F.zip_with("n", F.array(*(F.lit(float(overall.get(name, 0))) for name in languages)), lambda n, m: (n + 0.5) / (m + 1)).alias("_trust")
    )
    even = F.array(*[F.lit(1.0)] * k)
    logs = F.zip_with(
        heard, F.zip_with(F.coalesce("_prior", whole), F.coalesce("_trust", even), lambda a, b: F.log(a * b)), lambda a, b: a + b
    )
    joined = scored.join(by_host, "_host", "left").join(by_declared, "_declared", "left").withColumn("_logs", logs)
    top = F.array_max("_logs")
    posterior = 1 / F.aggregate(F.transform("_logs", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, x: a + x)
    found = F.element_at("_text", -1)
    per_trigram = F.array_max(heard) * (trust + found) / (trust * F.nullif(found, F.lit(0.0)))
    unlearned = F.coalesce(~F.col("_declared").isin(languages) & (per_trigram < -np.log(_SLOTS).item()), F.lit(False))
    return joined.select(
        *(c for c in rows.columns if not c.startswith("_")),
        F.when(unlearned, F.col("_declared")).otherwise(_best(F.col("_logs"), languages)).alias("language"),
        F.when(~unlearned, posterior).alias("posterior"),
        (unlearned | ((posterior >= min_posterior) & (found > 0))).alias("accepted"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of all documents, from their text, declared language and source, and whether they are accepted."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang", "source")
    return with_language(documents, F.col("lang"), F.col("source")).drop("text", "source")


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of all web pages, from their visible text, the language of their html tag and the host in their address."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1)
    host = F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1)
    named = pages.select("page_id", "url", visible.alias("text"), F.nullif(declared, F.lit("")).alias("lang"), F.nullif(host, F.lit("")).alias("host"))
    return with_language(named, F.col("lang"), F.col("host")).drop("text")
