"""Load operators (facts, watermarks, type-1/type-2 histories) and the fraud rules."""
