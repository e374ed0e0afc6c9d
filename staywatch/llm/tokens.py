"""Token ids of texts inside Python workers."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: Words whose tokens a Python worker remembers; it starts anew beyond this.
REMEMBERED_WORDS = 250_000
#: Letters that normalising only lower-cases.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
#: Plain words that are encoded as one text.
JOINED_WORDS = 250


class WordTokens:
    """Token ids of whole texts, looked up word by word.

    The tokenizer never joins characters across white space, nor a letter with
    the punctuation after it, so a text's ids are those of its words and their
    punctuation in a row, and each different one is encoded once.
    """

    def __init__(self, tokenizer: Tokenizer, remembered: int = REMEMBERED_WORDS):
        self.tokenizer, self.remembered = tokenizer, remembered
        self.letters_only = Tokenizer(tokenizer.model)
        self.letters_only.normalizer = Lowercase()
        self.letters_only.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer must mark the last token of a word")
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self._start_anew()

    def _start_anew(self) -> None:
        # New words take the next number; their ids are ``ids[start : start + size]``.
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        texts = pa.array(texts, pa.large_string()).fill_null("")
        # The tokenizer ignores case, but for special tokens and letters with combining marks.
        cased = pc.match_substring_regex(texts, r"<\||[\x{300}-\x{33f}]")
        texts = pc.if_else(cased, texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, f"({LETTER})([.,;:!?%$&*#])", r"\1 \2"))
        numbered = words.flatten().dictionary_encode()
        different = numbered.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.numbers) > self.remembered:
            self._start_anew()
        known = len(self.numbers)
        number = np.fromiter(map(self.numbers.__getitem__, different), np.int64, len(different))
        self._learn(numbered.dictionary.filter(pa.array(number >= known)))
        # Each word's ids are copied from those of the different words, all texts at once.
        word = number[numbered.indices.to_numpy()]
        lengths = self.sizes[word]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.repeat(self.starts[word] - ends[:-1], lengths) + np.arange(ends[-1])
        ids = self.ids[places].tobytes()
        bounds = 4 * ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _learn(self, words: pa.Array) -> None:
        """Add the ids of new words, in the order of their numbers."""
        # Splitting leaves a word of letters whole, and only its last token ends a word.
        plain = pc.match_substring_regex(words, f"^{LETTER}+$")
        letters, others = words.filter(plain).to_pylist(), words.filter(pc.invert(plain)).to_pylist()
        joined = [" ".join(letters[at : at + JOINED_WORDS]) for at in range(0, len(letters), JOINED_WORDS)]
        of_letters = np.concatenate([np.empty(0, "<u4"), *_encoded(self.letters_only, joined)])
        of_others = _encoded(self.tokenizer, others)
        ends, plain = np.flatnonzero(self.ends_word[of_letters]) + 1, plain.to_numpy(zero_copy_only=False)
        sizes = np.empty(len(words), np.int64)
        sizes[plain], sizes[~plain] = np.diff(ends, prepend=0), [*map(len, of_others)]
        # The ids of all words of letters come first.
        starts, order = np.empty_like(sizes), np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.starts, self.sizes = np.concatenate((self.starts, starts)), np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, of_letters, *of_others))


def _encoded(tokenizer: Tokenizer, texts: list[str], at_a_time: int = 50) -> list[np.ndarray]:
    some = (texts[at : at + at_a_time] for at in range(0, len(texts), at_a_time))
    found = (tokenizer.encode_batch_fast(part, add_special_tokens=False) for part in some)
    return [np.array(encoding.ids, "<u4") for encoding in chain.from_iterable(found)]


_LOADED: dict[int, WordTokens] = {}


def tokens_of(model) -> WordTokens:
    """The worker's own tokenizer, kept from task to task with the words it knows."""
    text = model.value
    key = zlib.crc32(text.encode())
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _LOADED.clear()
        _LOADED[key] = WordTokens(Tokenizer.from_str(text))
    return _LOADED[key]
