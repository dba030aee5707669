"""What byte-level BPE vocabulary files have in common."""

from __future__ import annotations

import os
import re

#: Finds characters whose class (letter, number, other) or case depends on the version of Unicode, or that
#: normalisation may change; texts that hold one are encoded by the tokenizers library alone.
UNSETTLED = re.compile("[^\u0000-˿Α-ώЀ-ҁ‐-‧€]")


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(rest)}


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
