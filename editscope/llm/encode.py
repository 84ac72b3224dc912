"""Token ids of texts with a byte-level BPE vocabulary, fast where it is safe."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside the Latin blocks, where two regex engines may class letters and spaces differently.
_OTHER = re.compile("[^\t\n\r -~¡-ɏ]")


class Encoder:
    """Encode with ``tokenizers``; plain Latin texts go through the equivalent, faster rank file.

    The rank file is the one with the same name and the ending ``.tiktoken``; without it,
    every text takes the slower way.  Ids are the same either way.  Texts that quote one of the
    vocabulary's added tokens, such as an end marker, get that token's id and take the slower way.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        added = [re.escape(token.content) for token in self.exact.get_added_tokens_decoder().values()]
        self.slow = re.compile("|".join([_OTHER.pattern, *added]))
        ranks = os.path.splitext(path)[0] + ".tiktoken"
        self.fast = None
        if os.path.exists(ranks):
            import base64

            import tiktoken

            with open(ranks, "rb") as lines:
                merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self.fast is not None and not self.slow.search(text):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)


def default_tokenizer() -> str:
    """The GPT-style byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
