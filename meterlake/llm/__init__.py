"""Operators that prepare text corpora for training language models. Nothing else in meterlake depends on them."""

import sys

from meterlake.session import register_modules_by_value

register_modules_by_value(sys.modules[__name__])
