"""Encode text as token ids using a `tokenizers` definition, caching the result for each distinct word."""

import json
import re
from array import array
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from railtally.llm.blocks import BoundedCache

# Preprocessing steps of word-level BPE tokenizers: drop whitespace, lowercase, and split letters from punctuation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin letters with optional trailing punctuation. The steps above only lowercase and split such words.
_PLAIN_WORD = re.compile(r'([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?")]*)')

MAX_CACHED_WORDS = 1_000_000


class TextEncoder:
    """Encodes texts as packed token ids, using 16 bits per id if the vocabulary fits.

    Word-level tokenizers encode each word independently, so each worker caches token ids by word and
    calls the tokenizer only on a cache miss. All other tokenizers are called on whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.id_type = "H" if max(end_id, *vocabulary.values()) < 1 << 16 else "I"
        self._definition = tokenizer_json
        self._end = array(self.id_type, [end_id]).tobytes()
        config = json.loads(tokenizer_json)
        all_added_are_special = all(
            token["special"] for token in config["added_tokens"]
        )
        self._by_word = all_added_are_special and all(
            config[name] == step for name, step in WORD_LEVEL_STEPS.items()
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._ask(text) + self._end for text in texts.to_pylist()]
        return [
            ids + self._end
            for ids in self._known_words.joined(pc.ascii_split_whitespace(texts))
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Encode special tokens in documents as plain text to prevent control token injection.
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _known_words(self) -> BoundedCache:
        model = self._tokenizer.model
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

        def encode_word(word: str) -> bytes:
            match = _PLAIN_WORD.fullmatch(word)
            if not match:
                return self._ask(word)
            letters = match[1].lower()
            if letters != word:
                return cache[letters] + cache[match[2]]
            piece = word if word.isascii() else byte_level.pre_tokenize_str(word)[0][0]
            return array(
                self.id_type, [token.id for token in model.tokenize(piece)]
            ).tobytes()

        cache = BoundedCache(encode_word, MAX_CACHED_WORDS)
        return cache

    def _ask(self, text: str) -> bytes:
        return array(
            self.id_type, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
