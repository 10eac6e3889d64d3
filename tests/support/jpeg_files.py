"""Reference JPEG decoding using Java ImageIO."""

import numpy as np
from pyspark.sql import SparkSession


def read_jpeg(spark: SparkSession, content: bytes | None) -> np.ndarray | None:
    """Decode a JPEG to a greyscale or RGB array, or return None if it lacks a leading SOI or trailing EOI marker."""
    if not content or content[:2] != b"\xff\xd8" or content[-2:] != b"\xff\xd9":
        return None
    image = spark._jvm.javax.imageio.ImageIO.read(
        spark._jvm.java.io.ByteArrayInputStream(content)
    )
    bgr = np.frombuffer(image.getRaster().getDataBuffer().getData(), np.uint8)
    return bgr.reshape(image.getHeight(), image.getWidth(), -1)[..., ::-1]
