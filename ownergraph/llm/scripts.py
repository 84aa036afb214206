"""Unicode script (writing system) detection by code point range."""

from __future__ import annotations

from functools import cache

import numpy as np

from ownergraph.llm.arrays import concat_ranges

# Unicode blocks for each script. A mixed-script word is assigned the script listed last, so Han
# with kana is treated as Japanese. Letters outside all ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}
# Scripts written without spaces between words, and the full-width punctuation they use.
_UNSPACED_RANGES = [
    *SCRIPT_RANGES["Thai"],
    *SCRIPT_RANGES["Han"],
    *SCRIPT_RANGES["Kana"],
]
_FULLWIDTH_PUNCTUATION_RANGES = [(0x3000, 0x303F), (0xFF01, 0xFF20)]
NO_LETTER, OTHER_SCRIPT = 0, 1
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2


@cache
def script_table() -> np.ndarray:
    """Return a lookup table from code point to script id, with ``NO_LETTER`` for non-letters."""
    table = np.full(0x110000, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        NO_LETTER
    )
    return table


def find_unspaced_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of clause boundaries in scripts written without spaces."""
    starts = np.flatnonzero(data >= 0xE0)
    ends = starts + np.where(data[starts] >= 0xF0, 4, 3)
    multibyte_chars = data[concat_ranges(starts, ends - starts)].tobytes().decode()
    code_points = np.frombuffer(multibyte_chars.encode("utf-32-le"), "<u4")
    is_punctuation = _in_ranges(code_points, _FULLWIDTH_PUNCTUATION_RANGES)
    in_clause = is_punctuation | _in_ranges(code_points, _UNSPACED_RANGES)
    return np.union1d(
        np.setxor1d(starts[in_clause], ends[in_clause], assume_unique=True),
        ends[is_punctuation],
    )


def _in_ranges(code_points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return np.logical_or.reduce(
        [(code_points >= first) & (code_points <= last) for first, last in ranges]
    )
