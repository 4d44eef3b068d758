"""Arrays in files that every worker maps into memory."""

from __future__ import annotations

import os
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import SparkSession

from rfmlab.session import scratch_path


def mounted_folder(spark: SparkSession, folder: str) -> str:
    """The local path of a folder that is mounted on every machine; an error if it lies in another kind of store."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    if (urlparse(folder).scheme or urlparse(default).scheme) != "file":
        raise ValueError(f"workers map files into memory, so {folder} must be a mounted folder")
    return urlparse(folder).path


def new_mounted_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below ``spark.checkpoint.dir``, by its local path."""
    return mounted_folder(spark, scratch_path(spark, name))


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write a file whole or not at all, so that a repeated task does no harm."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.npy")
    own = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
    with open(own, "wb") as out:
        np.save(out, values)
    os.replace(own, path)


@lru_cache(512)
def mapped_array(folder: str, name: str) -> np.ndarray:
    return np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")
