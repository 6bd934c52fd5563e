"""Token counting and encoding using the vocabularies of public byte-pair encoding (BPE) tokenizers."""
