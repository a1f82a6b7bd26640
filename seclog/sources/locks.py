"""Exclusive table write locks that work across threads and applications."""

import threading
import time
import uuid
from weakref import WeakValueDictionary

from seclog.sources.folders import SharedPath

LEASE_SECONDS = 120.0

_APPLICATION_ID = uuid.uuid4().hex
_locks: WeakValueDictionary[str, "WriterLock"] = WeakValueDictionary()
_locks_guard = threading.Lock()


class WriterLock:
    """A reentrant, lease-based lock backed by a lock file in the table's directory.

    The holder renews the lease while other writers block. A lock file not renewed for
    ``LEASE_SECONDS`` is assumed to belong to a dead application and is archived. The file system
    must support exclusive file creation.
    """

    def __init__(self, lock_file: SharedPath):
        self._file = lock_file
        self._threads = threading.RLock()
        self._depth = 0

    @classmethod
    def at(cls, lock_file: SharedPath) -> "WriterLock":
        """Get or create the application-wide lock for ``lock_file``."""
        with _locks_guard:
            return _locks.setdefault(str(lock_file), cls(lock_file))

    def __enter__(self) -> None:
        self._threads.acquire()
        try:
            if self._depth == 0:
                self._claim()
        except BaseException:
            self._threads.release()
            raise
        self._depth += 1

    def __exit__(self, *_) -> None:
        self._depth -= 1
        try:
            if self._depth == 0:
                self._released.set()
                self._renewal.join()
                if self._file.read_text_if_present() == _APPLICATION_ID:
                    self._file.remove()
        finally:
            self._threads.release()

    def _claim(self) -> None:
        while not self._file.try_write_text(_APPLICATION_ID):
            if self._file.read_text_if_present() == _APPLICATION_ID:
                break
            if self._file.age_seconds() > LEASE_SECONDS:
                self._file.retire()
            else:
                time.sleep(LEASE_SECONDS / 100)
        self._released = threading.Event()
        self._renewal = threading.Thread(target=self._renew, daemon=True)
        self._renewal.start()

    def _renew(self) -> None:
        while not self._released.wait(LEASE_SECONDS / 4):
            if self._file.read_text_if_present() == _APPLICATION_ID:
                self._file.write_text(_APPLICATION_ID, replace=True)
