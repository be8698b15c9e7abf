"""The typed parts of a chat message, and the visitor that flattens them into text with placeholders."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import NamedTuple, Protocol

# Spark schema for a message part. ``type`` determines which of the other fields apply.
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


class PartVisitor(Protocol):
    def visit_text(self, part: TextPart) -> None: ...
    def visit_image(self, part: ImagePart) -> None: ...
    def visit_audio(self, part: AudioPart) -> None: ...
    def visit_document(self, part: DocumentPart) -> None: ...


@dataclass(frozen=True)
class TextPart:
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


_PART_TYPES = {
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


def parse_part(row: Mapping) -> TextPart | ImagePart | AudioPart | DocumentPart:
    """Parse a `PART_SCHEMA` row. An unknown type falls back to a document if it has a URI, and to text otherwise."""
    part_cls = _PART_TYPES.get(
        row.get("type"), DocumentPart if row.get("uri") else TextPart
    )
    return part_cls(*(row.get(part_field.name) for part_field in fields(part_cls)))


@dataclass(frozen=True)
class MediaTokenCosts:
    """Settings for estimating how many tokens a model's encoders produce for an attachment.

    An image costs one token per square patch of side `patch_pixels`, capped at `max_image_tokens`, which is also the
    cost when its size is unknown. Audio of unknown length defaults to `default_seconds`, and a document to one page.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 1024
    tokens_per_second: float = 25
    default_seconds: float = 30
    tokens_per_page: int = 512


class Attachment(NamedTuple):
    kind: str
    uri: str | None
    tokens: int


@dataclass
class PartFlattener:
    """Visitor that flattens message parts in order. `texts` holds the text before, between and after `attachments`."""

    costs: MediaTokenCosts
    texts: list[str] = field(default_factory=lambda: [""])
    attachments: list[Attachment] = field(default_factory=list)

    def visit_text(self, part: TextPart) -> None:
        self.texts[-1] += part.text or ""

    def visit_image(self, part: ImagePart) -> None:
        n_cols, n_rows = (
            math.ceil(_positive_or_zero(side) / self.costs.patch_pixels)
            for side in (part.width, part.height)
        )
        self._attach(
            "image",
            part.uri,
            min(n_cols * n_rows or math.inf, self.costs.max_image_tokens),
        )

    def visit_audio(self, part: AudioPart) -> None:
        seconds = _positive_or_zero(part.seconds) or self.costs.default_seconds
        self._attach(
            "audio", part.uri, math.ceil(seconds * self.costs.tokens_per_second)
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document",
            part.uri,
            (_positive_or_zero(part.pages) or 1) * self.costs.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, tokens: int) -> None:
        self.attachments.append(Attachment(kind, uri, tokens))
        self.texts.append("")


def _positive_or_zero(size: float | None) -> float:
    """Return `size`, or 0 if it is missing or out of range."""
    return size if size is not None and 0 < size < 2**31 else 0
