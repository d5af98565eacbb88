"""An adaptive radix tree over keys made of fixed-width parts.

A node's children are found by their next byte. Their table grows with their number:
4 and 16 entries are searched, 48 are found through an index of 256 bytes, and 256 have a
place each. Bytes without a branch are kept together in one node (path compression).
"""

from __future__ import annotations

from collections.abc import Iterator


class Children:
    """Child nodes by their first byte, in the smallest of four layouts that holds them."""

    __slots__ = ("layout", "keys", "nodes")

    def __init__(self):
        self.layout, self.keys, self.nodes = 4, bytearray(), []

    def __len__(self) -> int:
        return sum(n is not None for n in self.nodes) if self.layout == 256 else len(self.nodes)

    def find(self, byte: int) -> Node | None:
        if self.layout == 256:
            return self.nodes[byte]
        at = self.keys[byte] - 1 if self.layout == 48 else self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one with the same byte."""
        if self.layout == 256:
            self.nodes[byte] = node
            return
        at = self.keys[byte] - 1 if self.layout == 48 else self.keys.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) == self.layout:
            self._grow()
            self.put(byte, node)
        else:
            self.nodes.append(node)
            if self.layout == 48:
                self.keys[byte] = len(self.nodes)
            else:
                self.keys.append(byte)

    def _grow(self) -> None:
        if self.layout == 4:
            self.layout = 16
        elif self.layout == 16:
            places = bytearray(256)
            for at, byte in enumerate(self.keys):
                places[byte] = at + 1
            self.layout, self.keys = 48, places
        else:
            self.layout, self.nodes = 256, [self.nodes[at - 1] if at else None for at in self.keys]
            self.keys = bytearray()

    def in_order(self) -> Iterator[Node]:
        """The children by their bytes, ascending."""
        if self.layout == 256:
            return (n for n in self.nodes if n is not None)
        if self.layout == 48:
            return (self.nodes[at - 1] for at in self.keys if at)
        return (n for _, n in sorted(zip(self.keys, self.nodes, strict=True), key=lambda pair: pair[0]))


class Node:
    """The bytes from the parent's end to the next branch or end of a key, and the values of keys that end here."""

    __slots__ = ("path", "values", "children")

    def __init__(self, path: bytes, values: list | None = None):
        self.path, self.values, self.children = path, values or [], Children()


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = 0, size
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class RadixTree:
    """Values by keys whose length is a multiple of ``width``."""

    def __init__(self, width: int):
        self.width, self.root = width, Node(b"")

    def insert(self, key: bytes, value) -> None:
        node = self.root
        while key:
            child = node.children.find(key[0])
            if child is None:
                node.children.put(key[0], Node(key, [value]))
                return
            same = _common(child.path, key)
            if same < len(child.path):
                upper = Node(child.path[:same])
                child.path = child.path[same:]
                upper.children.put(child.path[0], child)
                node.children.put(key[0], upper)
                child = upper
            node, key = child, key[same:]
        node.values.append(value)

    def parts(self) -> Iterator[tuple[int, int, list]]:
        """Each distinct prefix of whole parts, parents first and siblings in order.

        Gives its number of parts, the number of its parent in this order (-1 for the root)
        and the values of the keys that end there. Branches inside a part give nothing.
        """
        yield 0, -1, self.root.values
        count, stack = 1, [(child, 0, 0) for child in reversed(list(self.root.children.in_order()))]
        while stack:
            node, start, parent = stack.pop()
            end = start + len(node.path)
            for depth in range(start // self.width + 1, end // self.width + 1):
                yield depth, parent, node.values if depth * self.width == end else []
                parent, count = count, count + 1
            stack += [(child, end, parent) for child in reversed(list(node.children.in_order()))]
