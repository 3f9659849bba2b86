"""Batch jobs. Each reads its inputs, applies operators, writes its outputs and logs a summary.

Outputs are versioned tables, so a job interrupted at any point can be safely rerun.
"""
