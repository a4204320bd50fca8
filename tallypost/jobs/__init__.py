"""Batch jobs that maintain stored tables. Every job can be interrupted at any point and safely rerun."""
