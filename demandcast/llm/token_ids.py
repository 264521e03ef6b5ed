"""Token ids of whole text columns, encoding each different word of a batch once."""

from __future__ import annotations

import os
from collections import ChainMap
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_OF_DOCUMENT = 1
WORDS_AT_ONCE = 10_000  # the tokenizer takes much memory for each word of a call
VOCABULARY = "word_bpe_49k.json"


class BatchEncoder:
    """Token ids of texts, each followed by ``END_OF_DOCUMENT``.

    The vocabulary never joins characters across white space, so the ids of a
    text are those of its words in turn.  Lower-casing A-Z leaves the ids
    alone as well, and makes more words alike.  Arrow finds the different
    words of a batch; up to ``limit`` of them are remembered for the next one.
    """

    def __init__(self, path: str, limit: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(tokens.values()) + 1
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as one array, and the place in it where each text begins, with the end of the last.

        Null texts count as empty.
        """
        texts = texts.fill_null("")
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        different = words.flatten().dictionary_encode()
        found = self._of_words(different.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
        ids, firsts = np.frombuffer(b"".join([*found, bytes(4)]), "<u4"), np.cumsum(sizes, dtype=np.int32) - sizes
        index = different.indices.to_numpy()
        # Every text has a word, if only an empty one; its last word gets one place more, for the end of the document.
        last = words.offsets.to_numpy()[1:] - words.offsets[0].as_py() - 1
        own = sizes.take(index)
        own[last] += 1
        ends = np.cumsum(own, dtype=np.int32)
        out = ids.take(np.arange(own.sum(), dtype=np.int32) + np.repeat(firsts.take(index) - ends + own, own))
        starts = np.append(0, ends[last])
        out[starts[1:] - 1] = END_OF_DOCUMENT
        # Special tokens are found before lower-casing, so texts that may hold one are encoded whole.
        special = np.nonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False))[0].tolist()
        if special:
            parts = np.split(out, starts[1:-1])
            for i in special:
                whole = self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
                parts[i] = np.array([*whole, END_OF_DOCUMENT], "<u4")
            out, starts = np.concatenate(parts), np.append(0, np.cumsum([len(part) for part in parts]))
        return out, starts

    def _of_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit numbers."""
        known = self.known
        found = list(map(known.get, words))
        places = [i for i, ids in enumerate(found) if ids is None]
        if not places:
            return found
        missing = [words[i] for i in places]
        # A full stop or comma after a letter is a token of its own.
        marked = [word for word in missing if word[-1:] in (".", ",") and "a" <= word[-2:-1] <= "z"]
        bare = set(missing).difference(marked).union([word[:-1] for word in marked], ".,")
        new = self._encoded([word for word in bare if word not in known])
        both = ChainMap(new, known)
        new |= {word: both[word[:-1]] + both[word[-1]] for word in marked}
        for i, word in zip(places, missing, strict=True):
            found[i] = new[word]
        # Common words come up early, so the first ones are worth keeping.
        known |= {word: new[word] for word in islice(missing, max(0, self.limit - len(known)))}
        return found

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        out = {}
        for start in range(0, len(words), WORDS_AT_ONCE):
            out |= self._encoded_part(words[start : start + WORDS_AT_ONCE])
        return out

    def _encoded_part(self, words: list[str]) -> dict[str, bytes]:
        # Words of letters alone are encoded in one go; each of them has one token that ends a word, its last.
        letters = [word for word in words if word.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.nonzero(self.ends_word[ids])[0] + 1)
        if len(ends) == len(letters):
            raw, ends = ids.tobytes(), ends.tolist()
            out = {word: raw[a:b] for word, a, b in zip(letters, [0, *ends], ends, strict=False)}
            words = [word for word in words if not word.isalpha()]
        else:  # lower-casing takes a few letters apart
            out = {}
        for word, encoded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            out[word] = np.array(encoded.ids, "<u4").tobytes()
        return out


def larger_batches(batches: Iterator[pa.RecordBatch], size: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, which share more words."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


@lru_cache(maxsize=1)
def batch_encoder(path: str, limit: int = 300_000) -> BatchEncoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    return BatchEncoder(path, limit)
