"""Column functions checked against plain Python versions of the same rules."""

from __future__ import annotations

import random
import re

import pytest
from feedsmith.functions.links import deeplink, image_link, legacy_image_link

FORBIDDEN = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def _random_texts(count: int = 300) -> list[str | None]:
    rng = random.Random(7)
    pool = (
        [chr(c) for c in range(0, 0x20)]
        + list("aZ09 &<>'\"]]>-_/")
        + ["ñ", "É", "ü", "\u00a0", " ", "\ufffd", "\ufffe", "\uffff", "\U0001f600", "\U00010348"]
    )
    texts: list[str | None] = [None, ""]
    for _ in range(count):
        texts.append("".join(rng.choice(pool) for _ in range(rng.randint(0, 40))))
    return texts


def test_links(spark):
    df = spark.createDataFrame(
        [("cat", "slug", 12), (None, "slug", 3), ("cat", None, None), ("c'a", "o'b", 1234567)],
        "c string, s string, i long",
    )
    rows = df.select(
        deeplink("c", "s").alias("d"), image_link("i", "s").alias("img"), legacy_image_link("i").alias("legacy")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("/cat/slug", "/12-large_default/slug.jpg", "/img/p/12/12-large_default.jpg"),
        (None, "/3-large_default/slug.jpg", "/img/p/3/3-large_default.jpg"),
        (None, None, None),
        ("/c'a/o'b", "/1234567-large_default/o'b.jpg", "/img/p/1234567/1234567-large_default.jpg"),
    ]
