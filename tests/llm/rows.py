"""Small made-up documents with odd rows: null, empty and blank texts, copies, one very long word and extra columns."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, score int"
SYLLABLES = {"en": "the ing er on an re th ha".split(), "de": "der ung sch ein heit zu ß ä".split()}


def sentence(pick: random.Random, lang: str = "en", words: int = 9) -> str:
    made = ["".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def documents(count: int = 120) -> list[tuple]:
    pick = random.Random(11)
    rows = []
    for i in range(count):
        lang = "de" if i % 3 == 0 else "en"
        text = " ".join(sentence(pick, lang) for _ in range(pick.randint(1, 14)))
        rows.append((i, text, lang, f"s{i % 4}", i))
    for i in range(0, 40, 2):  # near copies, with a few words changed
        words = rows[i][1].split()
        words[len(words) // 2] = "changed"
        rows.append((count + i, " ".join(words), rows[i][2], "s1", 0))
    odd = [None, "", " \n\t ", "one", "one", "x" * 5000, "12 34", "Ünï cödé word", rows[5][1], rows[5][1].upper()]
    return rows + [(1000 + i, t, None, None, None) for i, t in enumerate(odd)]


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(pattern, lower)
