"""The shared work folder that jobs use for staging, state and manifests.

Jobs never use a machine-local temporary folder: on a cluster every
executor must reach the staging files.  The folder is the one the cluster
names in ``spark.checkpoint.dir`` (or the session's checkpoint directory).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from keyed_export.files import join, qualify, remove_tree


def shared_work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach.

    When none is set and the session runs in local mode, where driver and
    executors share one machine, a new temporary folder is made the
    checkpoint folder.  On a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyed-export-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no shared work folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach"
    )


class RunFolder:
    """A fresh folder under the shared work root, owned by one run.

    ``path(name)`` gives sub-folders.  :meth:`remove` deletes only what this
    run created: the folder itself was made here, under a unique name.
    """

    def __init__(self, spark: SparkSession, purpose: str, root: str | None = None) -> None:
        base = root if root is not None else shared_work_root(spark)
        self.uri = join(qualify(spark, base), f"keyed-export/{purpose}-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return join(self.uri, name)

    def remove(self, name: str | None = None) -> None:
        remove_tree(self.path(name) if name else self.uri)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession, root: str | None = None) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python on executors (the publish step of the file sink)
    need the package there.  On a cluster, install it on every node or pass
    it with ``spark-submit --py-files``; this helper does the latter for a
    running session by zipping the package into the shared work folder and
    calling ``SparkContext.addPyFile``.  It runs once per application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import io
    import zipfile
    from pathlib import Path

    import keyed_export
    from keyed_export.files import resolve

    package_dir = Path(keyed_export.__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent).as_posix())
    target = join(qualify(spark, root if root is not None else shared_work_root(spark)), f"keyed-export/package-{uuid.uuid4().hex}.zip")
    fs, path = resolve(target)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
