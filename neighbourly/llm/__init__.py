"""Operations for preparing language-model training data: classification,
duplicate removal, decontamination, sharding and packing of documents."""
