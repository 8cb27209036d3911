"""Page and image links of the feed, as column expressions.

Links carry no host: the shop serves them relative to its own address.  They
are built with ``concat``, which is NULL as soon as one part is NULL, so a
product without a slug gets no page or image link at all (never a link with a
hole in it).  Slugs are used as stored: no escaping, a quote stays a quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The image size name and file type of the shop's product pictures.
IMAGE_SIZE = "large_default"
IMAGE_EXTENSION = ".jpg"
LEGACY_IMAGE_FOLDER = "/img/p/"


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def deeplink(category_slug: Column | str, product_slug: Column | str) -> Column:
    """``/{category slug}/{product slug}``; NULL when either slug is NULL."""
    return F.concat(F.lit("/"), _text(category_slug), F.lit("/"), _text(product_slug))


def image_link(id_image: Column | str, product_slug: Column | str) -> Column:
    """``/{id}-large_default/{product slug}.jpg``; NULL when a part is NULL."""
    return F.concat(
        F.lit("/"), _text(id_image), F.lit(f"-{IMAGE_SIZE}/"), _text(product_slug), F.lit(IMAGE_EXTENSION)
    )


def legacy_image_link(id_image: Column | str) -> Column:
    """``/img/p/{id}/{id}-large_default.jpg``: the whole id is one folder."""
    i = _text(id_image)
    return F.concat(F.lit(LEGACY_IMAGE_FOLDER), i, F.lit("/"), i, F.lit(f"-{IMAGE_SIZE}{IMAGE_EXTENSION}"))
