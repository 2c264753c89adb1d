"""Helpers that feed a file-source stream one file at a time."""

import os
import uuid


class LineFeed:
    """A folder of text files; every ``add`` is one new file (one micro-batch)."""

    def __init__(self, root: str):
        self.root = root
        self.count = 0
        os.makedirs(root, exist_ok=True)

    def add(self, *lines: str) -> None:
        path = os.path.join(self.root, f"{self.count:05d}-{uuid.uuid4().hex[:6]}.txt")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
        stamp = 1_600_000_000 + self.count
        os.utime(path, (stamp, stamp))
        self.count += 1

