"""Token counts of whole texts with a sentencepiece model, however long a text is.

Texts up to a chunk's length are encoded as they are. A longer one is encoded in
overlapping chunks with the offsets of their pieces, and two neighbouring chunks
are spliced at a boundary that both have inside their overlap and that is proven
stable: no vocabulary piece contains the two characters around it side by side,
so no merge can ever reach across it, whatever stands further left or right. If
the overlap holds no such place, it is widened, up to the whole text.
"""

from __future__ import annotations

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ..functions.shipping import ship_with_tasks
from .text_blocks import add_from_text

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


class TokenCounter:
    def __init__(self, model: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk_chars, overlap_chars
        self.inner: set[str] | None = None

    def counts(self, texts: list[str]) -> list[int]:
        found = {i: self.count_long(t) for i, t in enumerate(texts) if len(t) > self.chunk}
        short = iter(self.model.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [found[i] if i in found else len(next(short)) for i in range(len(texts))]

    def stable(self, text: str, at: int) -> bool:
        """Whether no encoding of any text can join the characters before and after ``at``."""
        if self.inner is None:
            pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
            self.inner = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        pair = text[at - 1:at + 1]
        if pair[0].isspace():
            return False
        written = self.model.normalize(pair).lstrip("▁")
        return written == pair.replace(" ", "▁") and written not in self.inner

    def boundaries(self, text: str, start: int, end: int) -> list[int]:
        """Where the pieces of one chunk begin, as offsets in the whole text."""
        pieces = self.model.encode(text[start:end], return_type="offset_mapping")["offsets"]
        return [start + begin for begin, _ in pieces]

    def count_long(self, text: str) -> int:
        """The count of a text longer than a chunk."""
        total, begin, counted = 0, 0, 0
        end = self.chunk
        here = self.boundaries(text, 0, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                start = max(begin, end - overlap)
                after = self.boundaries(text, start, min(start + self.chunk + overlap, len(text)))
                common = set(here).intersection(after)
                at = next((i for i in sorted(common, reverse=True)
                           if max(start, counted) < i < end and self.stable(text, i)), None)
                if at is not None or start == begin:
                    break
                overlap *= 2
            if at is None:  # nothing stable in the whole chunk: make the chunk itself longer
                end = min(begin + 2 * (end - begin), len(text))
                here = self.boundaries(text, begin, end)
                continue
            total += sum(counted <= i < at for i in here)
            counted, begin = at, start
            end = min(start + self.chunk + overlap, len(text))
            here = after
        return total + sum(i >= counted for i in here)


def count_tokens(df: DataFrame, model: bytes, text: str = "text", chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of the whole text without begin or end tokens.

    ``model`` is the content of a sentencepiece model file. A null text is read as
    empty and has no tokens. Repeated rows stay; other columns pass through unless
    named ``n_tokens``.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare():
        counter = TokenCounter(shared.value, chunk_chars, overlap_chars)
        return lambda texts: [pa.array(counter.counts(texts), pa.int64())]

    return add_from_text(df, text, "n_tokens bigint", prepare)


ship_with_tasks(__name__)
