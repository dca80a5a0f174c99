"""Reports wired together per input set, the two review phases, per-report jobs and reference SQL."""
