"""Personal data found by form, against the plain patterns, and in time that follows the length of the text."""

import random
import re
import time

from strata.llm.privacy import find_entities

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_forms_equal_the_plain_patterns():
    # Made-up texts from the characters that decide where a match starts and ends.
    draw = random.Random(1)
    for alphabet in ("a1.@_ -", "0125. ", "a.@"):
        for _ in range(4000):
            text = "".join(draw.choices(alphabet, k=draw.randrange(40)))
            found = find_entities(text)
            assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
            assert [s[1:] for s in found if s[0] == "ip"] == [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_long_runs_take_little_time():
    begun = time.perf_counter()
    assert find_entities("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]
    assert find_entities("7" * 1_000_000) == []
    assert find_entities("a" * 1_000_000 + " @ " + "@" * 1000) == []
    assert time.perf_counter() - begun < 10
