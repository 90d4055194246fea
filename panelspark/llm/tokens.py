"""Encoding texts with a word-level BPE vocabulary.

The vocabulary's tokenizer never joins characters across white space, so a
text's ids are those of its white-space separated words in a row.  Workers keep
the ids of words they have met, which leaves the tokenizer few words to merge.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# str.split() also splits at these, which the vocabulary counts as symbols.
NO_WHITE_SPACE = re.compile(r"[\x1c-\x1f]")
# Words of common characters only, without apostrophe or special token.  Their
# parts can go straight to the merges, which saves most of the encoding time.
COMMON = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+")
PART = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
# Words, and parts of words, that a worker remembers before it starts afresh.
REMEMBERED = 500_000


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes.

    ``known`` may give a word's ids from elsewhere, or None to have them merged.
    """

    def __init__(self, path: str, known: Callable[[str], bytes | None] | None = None):
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = load_tokenizer(path)
        self.known = known or (lambda word: None)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x21, 0x100)}

    def _merge_part(self, part: str) -> bytes:
        if len(self.parts) >= REMEMBERED:
            self.parts.clear()
        tokens = self.tokenizer.model.tokenize(part.translate(self.letters))
        ids = self.parts[part] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def merge(self, word: str) -> bytes:
        """Ids of one word by the vocabulary's merges."""
        if COMMON.fullmatch(word):
            return b"".join([self.parts.get(p) or self._merge_part(p) for p in PART.findall(word.lower())])
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """One value per text; a NULL text counts as empty."""
        for text in texts:
            text = text or ""
            words = WORD.findall(text) if NO_WHITE_SPACE.search(text) else text.split()
            new = set(words).difference(self.words)
            if len(self.words) + len(new) > REMEMBERED:
                self.words.clear()
                new = set(words)
            for word in new:
                ids = self.known(word)
                self.words[word] = self.merge(word) if ids is None else ids
            yield b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, which keeps its words between tasks."""
    return WordEncoder(path)
