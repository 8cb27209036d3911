"""Parse feed XML into comparable trees, and render a nested feed row the same way by hand."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from decimal import Decimal

from pyspark.sql import Row

ITEMS = {"discounts": "discount", "variants": "variant", "images": "image", "supplier_prices": "supplier_price"}
FORBIDDEN = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def tree(element: ET.Element):
    """(tag, text, children) with empty text as ''."""
    children = tuple(tree(c) for c in element)
    text = "" if children else (element.text or "")
    return (element.tag, text, children)


def parse(markup: str):
    return tree(ET.fromstring(markup.encode("utf-8")))


def _text(value) -> str:
    if value is None:
        return ""
    if isinstance(value, Decimal):
        return format(value, "f")
    if isinstance(value, bool):
        return "true" if value else "false"
    return FORBIDDEN.sub("", str(value))


def expected(row, tag: str = "product"):
    """The tree a nested feed row must render to, built independently of the library."""
    fields = row.asDict(recursive=False) if isinstance(row, Row) else dict(row)
    children = []
    for name, value in fields.items():
        if isinstance(value, list):
            items = tuple(expected(v, ITEMS[name]) for v in value)
            children.append((name, "", items))
        else:
            children.append((name, _text(value), ()))
    return (tag, "", tuple(children))
