"""Bronze layer: parse landed downloads into typed rows, without any cleaning."""
