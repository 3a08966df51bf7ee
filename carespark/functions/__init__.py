"""Column expressions shared by the jobs: text cleaning, formats, defaults."""

from carespark.functions.text import (
    WHITESPACE, contains_any, lower, or_default, strip, title_case, tokens,
)
from carespark.functions.formats import (
    availability_mode, day, size_label, stamp, template,
)
