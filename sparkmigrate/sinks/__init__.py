"""Writers: related target tables written per run, committed by a marker written last."""
