"""Adaptive radix tree over byte strings: compressed paths and node layouts that grow with the number of children."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from typing import Any


class SmallLayout:
    """Up to ``room`` children, found by searching their sorted first bytes."""

    def __init__(self, room: int):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def find(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> bool:
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) < self.room:
            at = bisect(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.nodes.insert(at, node)
        else:
            return False
        return True

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class IndexedLayout:
    """Up to 48 children; a table of 256 bytes tells each one's slot."""

    room = 48

    def __init__(self) -> None:
        self.slots, self.nodes = bytearray(256), []

    def find(self, byte: int) -> Node | None:
        slot = self.slots[byte]
        return self.nodes[slot - 1] if slot else None

    def put(self, byte: int, node: Node) -> bool:
        if self.slots[byte]:
            self.nodes[self.slots[byte] - 1] = node
        elif len(self.nodes) < self.room:
            self.nodes.append(node)
            self.slots[byte] = len(self.nodes)
        else:
            return False
        return True

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[slot - 1] for slot in self.slots if slot)


class DirectLayout:
    """One place for each of the 256 possible children."""

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def find(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> bool:
        self.nodes[byte] = node
        return True

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """The bytes that lead here from the parent, the value of the key that ends here, and the children."""

    __slots__ = ("children", "path", "value")

    def __init__(self, path: bytes, value: Any = None):
        self.path, self.value = path, value
        self.children: SmallLayout | IndexedLayout | DirectLayout = SmallLayout(4)

    def attach(self, child: Node) -> None:
        """Add a child, or replace the one with the same first byte; a full layout gives way to the next larger one."""
        while not self.children.put(child.path[0], child):
            room = self.children.room
            larger = SmallLayout(16) if room == 4 else IndexedLayout() if room == 16 else DirectLayout()
            for node in self.children:
                larger.put(node.path[0], node)
            self.children = larger


class RadixTree:
    """Keys with one value each; the root has an empty path."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: Any) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.find(key[at])
            if child is None:
                node.attach(Node(key[at:], value))
                return
            if not key.startswith(child.path, at):
                shared = shared_length(child.path, key[at : at + len(child.path)])
                upper = Node(child.path[:shared])
                child.path = child.path[shared:]
                upper.attach(child)
                node.attach(upper)
                child = upper
            node, at = child, at + len(child.path)
        node.value = value

    def walk(self) -> Iterator[tuple[Node, int, int]]:
        """Every node after its parent, with its parent's place in this order (-1: none) and the length of its key."""
        waiting, place = [(self.root, -1, 0)], 0
        while waiting:
            node, parent, length = waiting.pop()
            yield node, parent, length
            waiting.extend((child, place, length + len(child.path)) for child in node.children)
            place += 1


def shared_length(left: bytes, right: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
