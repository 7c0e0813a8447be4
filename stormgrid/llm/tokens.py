"""Token ids of whole texts, by a public word-level BPE tokenizer of the ``tokenizers`` library.

Most words of a corpus repeat.  Texts are cut where the tokenizer always starts a new word, the ids of
most different pieces are kept in a table per Python worker, and texts are put together from them.
The ids equal those of encoding each text on its own.  The tokenizer must ignore case and white space,
and its model must spell words in byte-level characters.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stormgrid.llm.text import Block, blocks, byte_values, hash_runs, ragged

MAX_PIECES, MAX_IDS, BLOCK = 1 << 20, 1 << 21, 1 << 20
PART = 1 << 18  # bytes of text whose pieces are cut and looked up together
LEARNED_AT_ONCE = 1 << 11  # pieces that the tokenizer encodes together, as it needs far more memory than their ids
SPACE, LETTER, DIGIT, MARK, GLUE = range(5)


def _kinds() -> np.ndarray:
    kinds = np.full(256, MARK, np.uint8)
    kinds[list(b"\t\n\x0b\x0c\r ")] = SPACE
    kinds[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = LETTER
    kinds[list(b"0123456789")] = DIGIT
    kinds[128:] = GLUE
    kinds[ord("'")] = GLUE
    return kinds


KINDS = _kinds()
VALUES = byte_values(bytes(range(256)))
VALUES[KINDS == SPACE] = 0
LATIN = 0xC3  # lead byte of the letters U+00C0 to U+00FF
SPELLING = ByteLevel(add_prefix_space=False, use_regex=False)


class WordEncoder:
    """Encodes texts with a tokenizer file whose words never cross white space.

    Pieces are kept in a table of fixed size.  Each has the slot that its hash names, where a later piece
    may replace it.  The table is emptied when the kept ids are too many.
    """

    def __init__(self, path: str, max_pieces: int = MAX_PIECES) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.slots = 1 << (max_pieces - 1).bit_length()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(self.slots, np.uint64)
        self.starts, self.lengths = np.zeros(self.slots, np.int32), np.zeros(self.slots, np.int32)
        self.ids, self.n_ids = np.zeros(1 << 16, np.uint32), 0

    def encode(self, texts: pa.Array):
        """Yield, per block of texts: its first row, all token ids, and each text's offsets into them."""
        for block in blocks(texts, BLOCK):
            raw = block.data.tobytes()
            if any(s in raw for s in self.special):
                yield block.row, *self._by_library(block, raw)
                continue
            own = texts[block.row : block.row + len(block.offsets) - 1]
            ids, ends = zip(*(self._by_pieces(part, part.data.tobytes()) for part in blocks(own, PART)))
            yield block.row, np.concatenate(ids), np.r_[0, np.cumsum(np.concatenate([np.diff(e) for e in ends]))]

    def _by_library(self, block: Block, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        ends = block.offsets.tolist()
        texts = [raw[a:b].decode() for a, b in zip(ends, ends[1:])]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

    def _by_pieces(self, block: Block, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        starts, values, glued = self._cut(block)
        hashes = hash_runs(values, starts)
        if self.n_ids > MAX_IDS:
            self.clear()
        slots = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        begins, lengths = self.starts[slots], self.lengths[slots]
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            _, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            ends = np.r_[starts[1:], len(raw)]
            found = [self._learn([raw[a:b].strip() for a, b in zip(starts[some].tolist(), ends[some].tolist())], glued[some].tolist())
                     for some in np.split(new, range(LEARNED_AT_ONCE, len(new), LEARNED_AT_ONCE))]
            new_begins, new_lengths = np.concatenate(found, 1)
            begins[missing], lengths[missing] = new_begins[inverse], new_lengths[inverse]
            self.hashes[slots[new]], self.starts[slots[new]], self.lengths[slots[new]] = hashes[new], new_begins, new_lengths
        total = np.r_[0, np.cumsum(lengths)]
        return self.ids[ragged(begins, lengths)], total[np.searchsorted(starts, block.offsets)]

    def _cut(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where pieces start, the bytes' hash values, and which pieces may hold several words.

        A piece ends at white space and between ASCII letters, digits and other marks.  Bytes beyond
        ASCII and apostrophes stay with their neighbours, as only the tokenizer knows where they
        belong; the common accented Latin letters count as letters.
        """
        kinds = KINDS[block.data]
        lead = np.flatnonzero(block.data[:-1] == LATIN)
        lead = lead[~np.isin(block.data[lead + 1], (0x97, 0xB7))]
        kinds[lead] = kinds[lead + 1] = LETTER
        last, this = kinds[:-1], kinds[1:]
        cut = np.ones(len(kinds), bool)
        cut[1:] = ((last != this) | (this == DIGIT)) & (last != GLUE) & (this != GLUE) | (last == SPACE)
        cut &= kinds != SPACE
        edges = block.offsets[:-1][block.offsets[:-1] < len(cut)]
        cut[edges] = kinds[edges] != SPACE
        starts = np.flatnonzero(cut)
        glued = np.zeros(len(starts), bool)
        glued[np.searchsorted(starts, np.flatnonzero(kinds == GLUE), "right") - 1] = True
        return starts, VALUES[block.data], glued

    def _learn(self, pieces: list[bytes], glued: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """Add the pieces' ids to the kept ones; returns where each piece's ids start, and how many they are."""
        others = [p.decode() for p, several in zip(pieces, glued) if several]
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else ())
        # Single words need no normalising but for their case, and no splitting, so the model can take them directly
        single = b" ".join(p for p, several in zip(pieces, glued) if not several).decode().lower()
        words = iter(SPELLING.pre_tokenize_str(single)[0][0].split("Ġ") if single else ())
        ids = [next(rest).ids if several else [t.id for t in self.model.tokenize(next(words))] for several in glued]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        starts, end = self.n_ids + np.cumsum(lengths) - lengths, self.n_ids + int(lengths.sum())
        if end > len(self.ids):
            self.ids = np.r_[self.ids[: self.n_ids], np.zeros(max(end, len(self.ids)), np.uint32)]
        self.ids[self.n_ids : end] = np.fromiter(chain.from_iterable(ids), np.uint32, end - self.n_ids)
        self.n_ids = end
        return starts, lengths


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The Python worker's own encoder of a tokenizer file, kept from task to task."""
    return WordEncoder(path)
