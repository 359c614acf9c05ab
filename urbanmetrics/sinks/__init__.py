"""Writers: landing partitions, exports, warehouse loads and quarantines."""
