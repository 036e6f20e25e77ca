"""Subword ids of whole texts from a tokenizer file, for use inside Spark tasks.

The tokenizer used here drops white space and never joins characters across
it, so a text's ids are its words' ids in a row. Most words repeat, so each
Python worker keeps the ids of the words it has met, within a bound; when half
of that is reached, it forgets those that have not come up since the last time.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Stands between words that are encoded together; no word is joined with it.
BETWEEN = "\x01"
#: Words encoded together, and such groups handed to the tokenizer at once.
TOGETHER, GROUPS = 64, 16
#: How a tokenizer must normalize and cut texts for the short way that plain words take.
NORMALIZER = rb'{"type":"Sequence","normalizers":[{"type":"NFC"},{"type":"Replace","pattern":{"Regex":"\\s+"},"content":" "},{"type":"Lowercase"}]}'
CUT = (rb"""{"type":"Sequence","pretokenizers":[{"type":"Split","pattern":{"Regex":"'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},"""
       rb'"behavior":"Removed","invert":true},{"type":"ByteLevel","add_prefix_space":false,"trim_offsets":true,"use_regex":false}]}')
#: Plain words have only printable ASCII characters and no apostrophe; their parts are runs of letters, digits and runs of others.
PLAIN, PARTS = "^[!-&(-~]+$", "([a-z]+|[0-9]|[^a-z0-9]+)"
#: What ``BETWEEN`` is after the tokenizer has put characters for bytes.
BETWEEN_PLAIN = "\u0101"


def plain_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """The same tokenizer for texts in lower case whose parts stand between blanks, if it cuts texts in the way known here."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    if [x and x.__getstate__() for x in (tokenizer.normalizer, tokenizer.pre_tokenizer)] != [NORMALIZER, CUT]:
        return None
    plain = Tokenizer.from_str(tokenizer.to_str())
    plain.normalizer, plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
    return plain


class WordIds:
    """Encodes texts word by word; ``held_chars`` bounds the remembered words."""

    def __init__(self, path: str, held_chars: int = 4_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = plain_tokenizer(self.tokenizer)
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held, self.held_chars = 0, held_chars

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One little-endian unsigned 32-bit id array per text; empty for null."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        found = self.word_bytes(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        place = words.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.frombuffer(b"".join(found), "<u4")))
        ends = np.concatenate([[0], np.cumsum(sizes[place])])[split.offsets.to_numpy()]
        ids = ids.take(words.indices).flatten().to_numpy()
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def word_bytes(self, words: list[str]) -> list[bytes]:
        """The ids of each of these different words."""
        if 2 * self.held > self.held_chars:
            self.known, self.older, self.held = {}, self.known, 0
        found = list(map(self.known.get, words))
        missing = [i for i, x in enumerate(found) if x is None]
        kept = {i: x for i in missing if (x := self.older.get(words[i])) is not None}
        new = [i for i in missing if i not in kept]
        kept.update(zip(new, self.encode_words([words[i] for i in new])))
        for i, x in kept.items():
            found[i] = self.known[words[i]] = x
            self.held += len(words[i])
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words; plain ones are lower-cased and cut here, which takes the tokenizer most of its time."""
        if self.plain is None or not words:
            return list(self.encode_together(self.tokenizer, words, BETWEEN))
        every = pa.array(words, pa.string())
        plain = pc.and_not(pc.match_substring_regex(every, PLAIN), pc.match_substring(every, "<|"))
        parts = pc.replace_substring_regex(pc.ascii_lower(every.filter(plain)), PARTS, r"\1 ").to_numpy(zero_copy_only=False).tolist()
        others = every.filter(pc.invert(plain)).to_numpy(zero_copy_only=False).tolist()
        encoded = self.encode_together(self.plain, parts, BETWEEN_PLAIN), self.encode_together(self.tokenizer, others, BETWEEN)
        return [next(encoded[0] if x else encoded[1]) for x in plain.to_numpy(zero_copy_only=False).tolist()]

    def encode_together(self, tokenizer: Tokenizer, words: list[str], between: str) -> Iterator[bytes]:
        """Encode many words together, as most of the time for a short text doesn't depend on its length."""
        for start in range(0, len(words), TOGETHER * GROUPS):
            groups = [words[i : i + TOGETHER] for i in range(start, min(start + TOGETHER * GROUPS, len(words)), TOGETHER)]
            for group, encoded in zip(groups, tokenizer.encode_batch_fast([f" {between} ".join(x) for x in groups], add_special_tokens=False)):
                yield from self.apart(group, np.array(encoded.ids, dtype="<u4"))

    def apart(self, words: list[str], ids: np.ndarray) -> list[bytes]:
        """Cut the ids of words that were encoded together."""
        ends = np.flatnonzero(ids == self.between[0])
        if len(self.between) > 1 or len(ends) != len(words) - 1:  # a word has that character itself
            return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        held, ends = ids.tobytes(), (4 * ends).tolist()
        return [held[a:b] for a, b in zip([0, *(x + 4 for x in ends)], [*ends, len(held)])]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's shared encoder of a tokenizer file."""
    return WordIds(path)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
