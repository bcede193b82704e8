"""Language identification by compression.

A text compresses best with a dictionary of its own language. Every language gets
a zstandard dictionary of raw sample text; a document is compressed with each, and
the smallest result names the language. Letter case, digits and punctuation are
left out, as they say little about the language.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .text_blocks import add_from_text

UNKNOWN = "und"
#: Bounds of the training sample: documents a language, and bytes of its dictionary.
SAMPLE_DOCUMENTS, DICTIONARY_BYTES = 120, 110_000
#: Texts are compressed in blocks, so that the dictionary and not the text's own past decides.
BLOCK, LEVEL, SHORTEST_MATCH = 8192, 6, 3
#: A lead of fewer bytes, or of a smaller share of the size, is too narrow to accept.
LEAST_LEAD, LEAST_SHARE = 2, 0.01
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The text's words in lower case with one space between them; nothing if they hold signs but no letter, such as ½."""
    plain = _OTHER.sub(" ", text.lower()).strip()
    return plain.encode("utf-8", "surrogatepass") if any(map(str.isalpha, plain)) else b""


def learn(docs: DataFrame, seed: int = 11) -> dict[str, bytes]:
    """A dictionary for every language of labelled documents (doc_id, text, lang).

    Up to 120 documents a language are read, chosen by a hash of their id; texts
    over 20,000 characters are only taken where others are lacking. Rows without a
    language or a letter are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.length("text") > 20_000, F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    # A dictionary holds no more than the end of a long text.
    end = F.substring("text", -DICTIONARY_BYTES, DICTIONARY_BYTES)
    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCUMENTS)
            .select("lang", "place", end.alias("text")).orderBy("lang", "place").collect())
    samples: dict[str, list[bytes]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: b" ".join(dict.fromkeys(texts))[-DICTIONARY_BYTES:] for lang, texts in samples.items()}


class Identifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors, self.tails, self.base = [], [], []
        for lang in self.languages:
            content = dictionaries[lang]
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK, dict_size=len(content), min_match=SHORTEST_MATCH,
                write_content_size=False, write_dict_id=False)
            words.precompute_compress(compression_params=how)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, compression_params=how))
            # Short texts do not compress by themselves; behind known text they show their cost.
            self.tails.append(content[:512] + b" ")
            self.base.append(len(self.compressors[-1].compress(self.tails[-1])))

    def sizes(self, text: bytes) -> np.ndarray:
        blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
        return np.array([sum(len(c.compress(tail + b)) - base for b in blocks)
                         for c, tail, base in zip(self.compressors, self.tails, self.base)], dtype=np.float64)

    def identify(self, text: str) -> tuple[str, float, bool]:
        """The language, the confidence from 0 to 1, and whether the lead is wide enough."""
        plain = letters(text)
        if not plain or not self.languages:
            return UNKNOWN, 0.0, False
        sizes = self.sizes(plain)
        best = int(sizes.argmin())
        lead = np.delete(sizes, best).min() - sizes[best] if len(sizes) > 1 else np.inf
        confidence = 1 / np.exp2(-np.minimum(sizes - sizes[best], 60)).sum()
        return self.languages[best], float(confidence), bool(lead >= max(LEAST_LEAD, LEAST_SHARE * max(sizes[best], 0)))


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` for the whole text.

    ``lang_accepted`` is false where the two smallest sizes are too close to tell. A
    text that is null or has no letter gets ``und`` with score 0. Repeated rows stay;
    other columns pass through unless named like the new ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def prepare():
        identifier = Identifier(shared.value)

        def compute(texts: list[str]) -> list[pa.Array]:
            languages, scores, accepted = zip(*map(identifier.identify, texts))
            return [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]

        return compute

    return add_from_text(docs, text, "lang_pred string, lang_score double, lang_accepted boolean", prepare)


ship_with_tasks(__name__)
