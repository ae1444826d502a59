"""File sinks: save modes, partition overwrites and fan-out of one result to multiple sinks."""
