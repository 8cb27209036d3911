"""Column functions of the feed: links, XML-safe text and id validation."""
from feedsmith.functions.links import deeplink, image_link, legacy_image_link

__all__ = [
    "deeplink",
    "image_link",
    "legacy_image_link",
]
