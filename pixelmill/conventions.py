"""Constants and type aliases shared by all image classification jobs."""

import math
from fractions import Fraction

# Image dimensions: (height, width) and (height, width, channels).
Size = tuple[int, int]
Shape = tuple[int, int, int]

NUM_CLASSES = 9

# Shapes of the images stored in pixel lines and in CSV records.
LINE_SHAPE = (64, 64, 3)
CSV_SHAPE = (64, 64, 1)
LINE_LENGTH = math.prod(LINE_SHAPE)

# A thumbnail is an 8x8 greyscale image, flattened for model input.
THUMBNAIL_SHAPE = (64,)

# Height and width that source images are resized to, and the resulting RGB shape.
IMAGE_SIZE = (256, 256)
IMAGE_SHAPE = (*IMAGE_SIZE, 3)

# Pixel normalisation divisors: one for tables and text, one for decoded images.
TABLE_PIXEL_SCALE = 250.0
IMAGE_PIXEL_SCALE = 255.0

# Start offsets of classes 0 to 8 in the file listing, followed by the end offset of class 8.
LISTING_BOUNDS = (0, 114, 1233, 3789, 5639, 5928, 7857, 9809, 10294, 11392)

# Label for files whose listing position is outside every label range.
DEFAULT_LABEL = 1

SEED = 4
TEST_FRACTION = Fraction(1, 5)
NOISE_RATE = 0.3

# Probabilities are clipped to this minimum before taking the log.
MIN_PROBABILITY = 1e-7
