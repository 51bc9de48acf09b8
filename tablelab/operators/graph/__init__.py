"""Graph measures over edge frames ``(src, dst[, weight])`` with implicit vertices."""
