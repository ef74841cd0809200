"""Structured Streaming jobs that process files incrementally as they arrive.

Each job stores its output and checkpoints in `out_dir`. By default, a call processes all available
input and returns the current result. Calling again with the same `out_dir` resumes from the
checkpoint, even after a crash, without losing or double-counting input. Set `every` to a trigger
interval, such as "1 minute", to keep the job running.

No watermarks are used, because the clinic enters some rows months late and none may be dropped.
"""
