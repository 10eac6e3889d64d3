"""Expire superseded versions to bound the storage used by a long-running writer."""

from collections import deque

from pixelmill.sources.outputs import Version
from pixelmill.sources.storage import remove_owned_folder


class RetentionPolicy:
    """Track one writer's published versions and delete superseded ones after ``grace`` further replacements.

    The grace period lets active readers finish. Versions are tracked only in memory, so those written by
    other runs are never deleted.
    """

    def __init__(self, grace: int):
        self._grace = grace
        self._live = []
        self._replaced = deque()

    def published(self, version: Version, replaces_earlier: bool = True) -> None:
        """Register a version that this writer just committed and delete any expired versions."""
        if replaces_earlier:
            self._replaced.append(self._live)
            self._live = []
        self._live.append(version)
        if len(self._replaced) > self._grace:
            for expired in self._replaced.popleft():
                remove_owned_folder(expired.spark, expired.folder)
