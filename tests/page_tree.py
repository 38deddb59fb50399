"""A simple tree-based HTML parser, used as a reference implementation for the regex parsing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from statline.functions.html import ElementSelector


@dataclass
class HtmlNode:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    content: list = field(default_factory=list)

    def matches(self, selector: ElementSelector) -> bool:
        value = self.attributes.get(selector.attribute) or ""
        return (
            self.tag == selector.tag
            and selector.equals in (None, value)
            and (selector.contains or "") in value
        )

    def children(self) -> list[HtmlNode]:
        return [part for part in self.content if isinstance(part, HtmlNode)]

    def all(self, selector: ElementSelector) -> Iterator[HtmlNode]:
        for child in self.children():
            if child.matches(selector):
                yield child
            yield from child.all(selector)

    def first(self, selector: ElementSelector) -> HtmlNode:
        return next(self.all(selector), HtmlNode())

    def first_text(self) -> str | None:
        return next((part for part in self.content if isinstance(part, str)), None)

    def text(self) -> str:
        return "".join(
            part if isinstance(part, str) else part.text() for part in self.content
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [HtmlNode()]

    def handle_starttag(self, tag, attrs):
        node = HtmlNode(tag, dict(attrs))
        self.open[-1].content.append(node)
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_comment(self, data):
        self.open[-1].content.append(HtmlNode())

    def handle_data(self, data):
        content = self.open[-1].content
        if self.open[-1].tag != "script":
            content.append(
                (content.pop() if content and isinstance(content[-1], str) else "")
                + data
            )


def parse_html(page: str | None) -> HtmlNode:
    builder = _TreeBuilder()
    builder.feed(page or "")
    builder.close()
    return builder.open[0]
