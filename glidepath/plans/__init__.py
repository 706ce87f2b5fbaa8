"""Jobs that modify stored data. Each can be interrupted at any point and safely rerun."""
