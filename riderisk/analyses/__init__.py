"""Trip and crash analyses, implemented as DataFrame transformations."""
