"""Identify a text's language by how well each language's dictionary compresses it.

Excerpts of labelled documents are joined to one raw-content dictionary per
language. A text is compressed with each of them, in blocks, so that a long
text is judged by the dictionaries throughout and not by its own repetitions.
The language of the smallest result wins; a narrow margin is reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
RESULT = "lang_pred string, score double, narrow boolean"


class CompressionClassifier:
    """Classifies texts with one dictionary per language.

    ``narrow`` marks texts whose two best sizes differ by less than ``margin`` of the better one.
    """

    def __init__(self, dictionaries: dict[str, bytes], level: int = 8, block: int = 2048, margin: float = 0.01):
        self.dictionaries, self.level, self.block, self.margin = dictionaries, level, block, margin
        self._open: dict[str, zstandard.ZstdCompressor] = {}

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        if not self._open:
            how = zstandard.ZstdCompressionParameters.from_level(self.level, min_match=3, write_content_size=0, write_checksum=0, write_dict_id=0)
            for lang, content in sorted(self.dictionaries.items()):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=how)
                self._open[lang] = zstandard.ZstdCompressor(dict_data=known, compression_params=how)
        return self._open

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, narrow)``; ``und`` with score 0 for texts without a letter."""
        if not text or not self.dictionaries or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        data = text.lower().encode("utf-8", "surrogatepass")
        blocks = [data[at : at + self.block] for at in range(0, len(data), self.block)]
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self._compressors().items()}
        best, *others = sorted(sizes, key=lambda lang: (sizes[lang], lang))
        # Sizes are code lengths; per kilobyte, so that long texts don't all get a score of 1.
        unit = 40 / max(len(data), 200)
        score = 1 / sum(math.exp(min(0, sizes[best] - sizes[lang]) * unit) for lang in sizes)
        return best, score, bool(others) and sizes[others[0]] - sizes[best] < self.margin * sizes[best]


def train_classifier(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", excerpts: int = 200, excerpt_chars: int = 200, **options) -> CompressionClassifier:
    """Learn one dictionary per language from rows with text and language.

    At most ``excerpts`` pieces of ``excerpt_chars`` characters, from different
    documents chosen by hash, represent a language, so the model's size depends
    on the number of languages alone.
    """
    key = F.xxhash64(F.col(id_col).cast("string"))
    start = 1 + F.pmod(key, F.greatest(F.length(text_col) - excerpt_chars, F.lit(0)) + 1).cast("int")
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(lang_col).alias("lang"), key.alias("key"), F.substring(F.col(text_col), start, F.lit(excerpt_chars)).alias("excerpt"))
    ranked = known.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("key", "excerpt"))).where(F.col("rank") <= 2 * excerpts)
    pieces: dict[str, dict[str, None]] = {}
    for lang, excerpt in ranked.orderBy("lang", "rank").select("lang", "excerpt").collect():
        found = pieces.setdefault(lang, {})
        if len(found) < excerpts:
            found[excerpt.lower()] = None  # equal pieces once
    return CompressionClassifier({lang: "\n".join(found).encode("utf-8", "surrogatepass") for lang, found in pieces.items()}, **options)


def language_of(text: Column, classifier: CompressionClassifier) -> Column:
    """``classifier`` applied to a text column: a struct of ``lang_pred, score, narrow``."""

    @F.pandas_udf(RESULT)
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [classifier.classify(t) for t in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "narrow"])

    return classify(text)


def identify_languages(docs: DataFrame, classifier: CompressionClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, narrow``.

    Null texts and texts without a letter are ``und`` with score 0. Only the id
    and text columns are read; repeated rows are judged alike.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), language_of(F.col(text_col), classifier).alias("found"))
    return found.select("doc_id", "found.*")
