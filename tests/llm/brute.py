"""Brute-force Python reference implementations of the operators."""

import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate, combinations, groupby, pairwise

import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def to_ranges(numbers):
    """Collapse sorted integers into half-open ranges."""
    groups = (
        list(group)
        for _, group in groupby(enumerate(numbers), lambda pair: pair[1] - pair[0])
    )
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def repetition_stats(text):
    """Count words, word characters, symbols, duplicate lines, repeated words and duplicate-line characters."""
    words = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    first_index = {line: i for i, line in reversed(list(enumerate(lines)))}
    duplicate_lines = [
        line
        for i, line in enumerate(lines)
        if WORD_PATTERN.search(line) and first_index[line] < i
    ]
    windows = ngrams(words, 8)
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    line_chars = sum(
        len(word) for line in duplicate_lines for word in WORD_PATTERN.findall(line)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(duplicate_lines),
        len(repeated),
        line_chars,
    )


def count_duplicated_chars(text, n):
    words = WORD_PATTERN.findall(text or "")
    seen = set()
    covered = set()
    for start, ngram in enumerate(ngrams(words, n)):
        if ngram in seen:
            covered.update(range(start, start + n))
        seen.add(ngram)
    return sum(len(words[i]) for i in covered)


def benchmark_windows(items, size=10):
    windows = defaultdict(set)
    for item_id, text in items:
        if words := PLAIN_WORD_PATTERN.findall(ascii_lower(text)):
            for window in ngrams(words, min(size, len(words))):
                windows[window].add("" if item_id is None else str(item_id))
    return dict(windows)


def contamination(text, windows):
    """Return a text's word count, contaminated word count, matched item IDs and matched character spans."""
    matches = list(PLAIN_WORD_PATTERN.finditer(ascii_lower(text)))
    hit_positions, item_ids = set(), set()
    for size in set(map(len, windows)):
        for start, window in enumerate(ngrams([match[0] for match in matches], size)):
            if window in windows:
                hit_positions.update(range(start, start + size))
                item_ids |= windows[window]
    spans = [
        (matches[first].start(), matches[stop - 1].end())
        for first, stop in to_ranges(sorted(hit_positions))
    ]
    return len(matches), len(hit_positions), sorted(item_ids), spans


def is_luhn_valid(number):
    doubled = [int(digit) * (2 if i % 2 else 1) for i, digit in enumerate(number[::-1])]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


def pii_spans(text):
    def get_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(get_digits(match)) <= 19
            and is_luhn_valid(get_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(get_digits(match)) <= 15,
        ),
    ]
    candidates = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def secret_spans(text):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def jaccard_groups(rows, n, threshold_pct):
    """Map each document ID to its distinct shingle count and the smallest ID in its connected component."""
    words_by_id = {
        doc_id: WORD_PATTERN.findall(ascii_lower(text)) for doc_id, text in rows
    }
    shingles = {
        doc_id: set(ngrams(words, min(n, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        overlap = (
            len(shingles[left] & shingles[right])
            if 100 * len(shingles[left]) >= threshold_pct * len(shingles[right])
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles}


def mix_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget to sources by weight, redistributing the excess until none exceeds ``max_epochs``."""
    targets, remaining = {
        source: 0 for source in sizes if weights[source] <= 0
    }, Fraction(budget) * sum(sizes.values())
    while active := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in active)
            for source in active
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in active
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return {source: float(target) for source, target in targets.items()}


def remove_duplicate_passages(rows, length):
    """Map each document ID to its removed byte ranges and its remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data, removed = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                span_start = (
                    removed.pop()[0] if removed and removed[-1][1] >= start else start
                )
                removed.append((span_start, start + length))
            seen.add(data[start : start + length])
        bounds = [0, *(offset for span in removed for offset in span), len(data)]
        results[doc_id] = removed, b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )
    return results


def split_url(url):
    host, slash, path = (
        (url or "").partition("://")[2].split("?")[0].split("#")[0].partition("/")
    )
    return ascii_lower(host), slash + path


def url_features(host, path):
    """Sum the weights of byte 3- to 5-grams by hash bucket, using a polynomial hash with a SplitMix64-style mixer."""
    features, gamma = Counter(), 0x9E3779B97F4A7C15
    for seed, data in ((1, f"^{host}$".encode()), (2, f"^{path}$".encode())):
        for ngram in (ngram for n in (3, 4, 5) for ngram in ngrams(data, n)):
            bits = (
                sum(
                    value * gamma**power
                    for power, value in enumerate([*ngram[::-1], seed])
                )
                + gamma
            ) % 2**64
            bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9 % 2**64
            bits = (bits ^ bits >> 27) * 0x94D049BB133111EB % 2**64
            features[bits >> 46] += (3 * len(data)) ** -0.5
    return features


@cache
def _load_tokenizers():
    """Return byte-level and SentencePiece encoders that map a whole text to ``(token_id, bytes)`` pairs."""
    byte_level = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    byte_level.encode_special_tokens = True
    sp_model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    non_printable_bytes = [*range(33), *range(127, 161), 173]

    def token_to_bytes(token):
        return bytes(
            non_printable_bytes[code - 256] if code > 255 else code
            for code in map(ord, token)
        )

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[1:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )

    def encode_byte_level(text):
        encoding = byte_level.encode(" " + text, add_special_tokens=False)
        return list(
            zip(encoding.ids, map(token_to_bytes, encoding.tokens), strict=True)
        )

    return encode_byte_level, lambda text: [
        (token_id, piece_to_bytes(sp_model.id_to_piece(token_id)))
        for token_id in sp_model.encode(text)
    ]


def alignment(text):
    """Return both tokenizers' token IDs and shared boundaries, the serialized groups and each link's ID pair."""
    encodings = [encode(text or "") for encode in _load_tokenizers()]
    if not text or any(
        b"".join(data for _, data in tokens) != f" {text}".encode()
        for tokens in encodings
    ):
        encodings = [[], []]
    ids = [[token_id for token_id, _ in tokens] for tokens in encodings]
    end_offsets = [
        list(accumulate(len(data) for _, data in tokens)) for tokens in encodings
    ]
    shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
    boundaries = [
        [i for i, end in enumerate(offsets, 1) if end in shared_offsets]
        for offsets in end_offsets
    ]
    groups = [
        [
            ",".join(map(str, ids[side][a:b]))
            for a, b in pairwise([0, *boundaries[side]])
        ]
        for side in (0, 1)
    ]
    byte_to_token = [
        [i for i, (_, data) in enumerate(tokens) for _ in data] for tokens in encodings
    ]
    links = [(ids[0][a], ids[1][b]) for a, b in set(zip(*byte_to_token, strict=True))]
    return *ids, *boundaries, ";".join(map("|".join, zip(*groups, strict=True))), links


def link_scores(all_links):
    """Return each pair's count and best flag, and each text's link count, best-link count and summed pair counts."""
    counts = Counter(link for links in all_links for link in links)
    max_counts = Counter()
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    is_best = {pair: count == max_counts[pair[1]] for pair, count in counts.items()}
    scores = [
        (len(links), sum(map(is_best.get, links)), sum(map(counts.get, links)))
        for links in all_links
    ]
    return [(*pair, counts[pair], is_best[pair]) for pair in counts], scores


def simhash(text, n=3):
    words = WORD_PATTERN.findall(ascii_lower(text))
    shingles = ngrams(words, min(n, len(words))) if words else []
    hashes = [
        format(xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42), "064b")
        for shingle in shingles
    ]
    return sum(
        2 ** (63 - i)
        for i, bits in enumerate(zip(*hashes, strict=True))
        if 2 * bits.count("1") > len(bits)
    )


def hamming_components(fingerprints, radius):
    """Map each key to the smallest key in its connected component. Fingerprints must be unsigned."""
    labels = {}
    for root in sorted(fingerprints):
        queue = [] if root in labels else [root]
        for key in queue:
            labels[key] = root
            neighbours = [
                other
                for other, bits in fingerprints.items()
                if (bits ^ fingerprints[key]).bit_count() <= radius
            ]
            queue += [other for other in neighbours if other not in labels]
            labels.update(dict.fromkeys(neighbours, root))
    return labels


def product_codes(vectors, n_subspaces=8, n_centroids=16, n_iterations=6):
    """Return product quantization codebooks, seeded from the first vectors, and each vector's code and error."""
    scaled_vectors = [
        [math.floor(4096 * component) for component in vector] for vector in vectors
    ]
    width = len(vectors[0]) // n_subspaces
    codebooks = []
    assignments = []

    def find_nearest_centroid(subvector, centroids):
        distances = [
            sum((a - b) ** 2 for a, b in zip(subvector, centroid, strict=True))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for start in range(0, n_subspaces * width, width):
        subvectors = [vector[start : start + width] for vector in scaled_vectors]
        centroids = subvectors[:n_centroids]
        for _ in range(n_iterations):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, centroids)[0]].append(
                    subvector
                )
            for index, members in clusters.items():
                centroids[index] = [
                    sum(column) // len(members) for column in zip(*members, strict=True)
                ]
        codebooks.append(centroids)
        assignments.append(
            [find_nearest_centroid(subvector, centroids) for subvector in subvectors]
        )
    by_vector = zip(*assignments, strict=True)
    return codebooks, [
        (bytes(index for index, _ in pairs), sum(error for _, error in pairs))
        for pairs in by_vector
    ]
