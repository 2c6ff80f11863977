"""Token ids of whole texts, looking repeated words up instead of encoding them again.

A tokenizer that drops white space and never joins characters across it gives a word the same ids
wherever the word stands.  Each Python worker therefore keeps the ids of the words it has met, so
most of a text is a table lookup.  The ids equal those of ``Tokenizer.encode`` on the whole text.
"""

from __future__ import annotations

import functools
import itertools
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

#: Words whose ids a worker keeps at once, about 170 MB.
MAX_WORDS = 1_000_000
#: Words whose ids a worker keeps after a task, about 15 MB.
COMMON_WORDS = 100_000


def _byte_characters() -> dict[int, str]:
    """The characters by which byte-level tokenizers write bytes that don't print."""
    hidden = [*range(33), *range(127, 161), 173]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()
#: Signs that a tokenizer never joins with letters or digits before them.
_SIGNS = "!#$%&()*+,-./:;<=>?@[]^_|~"
#: Words on which the shortcuts must agree with the tokenizer before they are used.
_PROBES = ("word", "Straße", "ÉLÈVE", "ciónque", "Ærøskøbing", "Word***", "x1,", "été.)", "A&&&")


class _Known(dict):
    """Words and their ids; unseen words are worked out when they are looked up."""

    def __init__(self, work_out: Callable[[str], bytes]):
        self.work_out = work_out

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.work_out(word)
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer that splits on, and drops, white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = _Known(self._ids)
        self.direct = True
        self.direct = all(self._ids(w.lower()) == self._whole(w) for w in _PROBES)
        self.known.clear()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a word of lower-case letters, from the model alone, which is several times faster."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _ids(self, word: str) -> bytes:
        """A word's ids.  Neither capitals nor signs behind a word change the ids of its letters, so
        ``Word***`` is put together from ``word`` and ``***``."""
        if self.direct:
            if word.isalpha() and _is_latin(word):
                low = word.lower()
                return self._letters(word) if low == word else self.known[low]
            stem = word.rstrip(_SIGNS)
            if len(stem) < len(word) and stem[-1:].isalnum():
                return self.known[stem] + self.known[word[len(stem):]]
        return self._whole(word)

    def keep_common(self) -> None:
        """Forget all words but those met first, which are mostly the common ones.  Workers outlive a task,
        and what they hold is missing for other work."""
        if len(self.known) > COMMON_WORDS:
            common = _Known(self._ids)
            common.update(itertools.islice(self.known.items(), COMMON_WORDS))
            self.known = common

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > MAX_WORDS:
            self.keep_common()
        look_up, out = self.known.__getitem__, []
        for text in texts:
            if any(s in text for s in self.special):  # may span words
                out.append(self._whole(text))
                continue
            if self.direct and _is_latin(text):
                text = text.lower()
            out.append(b"".join(map(look_up, text.replace("\n", " ").split(" "))))
        return out


def _is_latin(text: str) -> bool:
    return text.isascii() or max(text) < "\u0250"


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordEncoder(path)
