"""Structured Streaming versions of the data lake jobs, reading from file sources.

Each job resumes from its checkpoint without losing or duplicating rows. Events can arrive weeks
late and must still be counted, so there are no watermarks and state never expires. Keyed state is
stored on executor disks and backed by the checkpoint. Each micro-batch looks up only its own keys.
"""
