"""Operators against brute-force versions on small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from corpus_rows import corpus, sentence

from customsflow.llm import (chosen_path_join, personal_data, phrase_fingerprints, quality_votes, repeated_passages,
                             shard_balance, source_mix)

WORD = r"[^\x20\x09-\x0D]+"


def shared_texts(n=60):
    """Texts that share passages, with copies and near copies."""
    rng = random.Random(8)
    passages = [sentence(rng, 15) for _ in range(4)]
    texts = []
    for i in range(n):
        kind = i % 5
        if kind == 1:
            texts.append(texts[-1])
        elif kind == 2:
            words = texts[-1].split(" ")
            words[rng.randrange(len(words))] = "é"
            texts.append(" ".join(words))
        else:
            texts.append("\n".join([sentence(rng, 40), rng.choice(passages), sentence(rng, 30)]))
    order = rng.sample(range(n), n)
    return [(i, texts[i], "en", f"s{i % 3}", len(texts[i])) for i in order]


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 4000)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 4000)
    rows = shared_texts()
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.remove_repeats(corpus(spark, rows)).collect()}
    seen = {}
    for doc_id, text, *_ in sorted(rows):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], doc_id) < doc_id:
                gone[i:i + 50] = b"x" * 50
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert found[doc_id] == (len(data), len(data) - len(kept), len(re.findall(b"x+", bytes(gone))),
                                 hashlib.sha256(kept).hexdigest())


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(chosen_path_join, "BUCKET", 2)  # larger groups are split and compared in blocks
    rows = shared_texts() + [(100, "one two", "en", None, 7), (101, "one two", "en", None, 7), (102, "two one", "en", None, 7)]
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in chosen_path_join.near_duplicates(corpus(spark, rows)).collect()}
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, text)
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    near = {a: {b for b in sets if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    for a in sets:
        group, todo = {a}, [a]
        while todo:
            todo += (new := near[todo.pop()] - group)
            group |= new
        assert found[a] == (min(group), len(near[a]))


def test_quality_traits(spark):
    rng = random.Random(2)
    line = sentence(rng, 12)
    texts = [line, f"{line}\n{line}\n{sentence(rng, 5)}", "ha " * 40, f"{line} {line} {line[:30]}", "# * | <b>\n\n#", ""]
    rows = [(i, t, None, None, 0) for i, t in enumerate(texts)] + shared_texts()[:20]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    found = {r["doc_id"]: tuple(r)[1:6] for r in quality_votes.judge_quality(corpus(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, text)
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert found[doc_id] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(covered))


def test_votes_recover_hidden_classes():
    rng = random.Random(4)
    accuracy, hidden = [0.9, 0.85, 0.8, 0.75, 0.7], {}
    counts = Counter()
    for _ in range(4000):
        good = rng.random() < 0.7
        votes = tuple(-1 if rng.random() < 0.2 else int(good == (rng.random() < a)) for a in accuracy)
        counts[votes] += 1
        hidden.setdefault(votes, Counter())[good] += 1
    prior, weights = quality_votes.fit_votes(dict(counts))
    right = sum(hidden[v][prior + sum(w[x] for w, x in zip(weights, v, strict=True)) > 0] for v in counts)
    best = sum(max(c.values()) for c in hidden.values())
    assert right > 0.98 * best
    assert weights[0][1] > weights[4][1] > 0


def test_edited_texts(spark):
    rows = shared_texts() + [(200, None, None, None, 0), (201, "abc", None, None, 3)]
    found = {r["doc_id"]: r for r in phrase_fingerprints.compare_edited(corpus(spark, rows)).collect()}
    ordered = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    prints = {}
    for (doc_id, text), (_, other) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        row = found[doc_id]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == phrase_fingerprints.fingerprint(text).tobytes().hex()
        assert row["edited_fingerprint"] == phrase_fingerprints.fingerprint(edited).tobytes().hex()
        assert prints.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert (row["near_next"] == 1) == (text == other)


def test_likeness_estimates_shared_phrases():
    rng = random.Random(1)
    a, b = sentence(rng, 400), sentence(rng, 400)
    mixed = a[:len(a) // 2] + b[:len(a) // 2]

    def phrases(text):
        seen = set()
        phrase_fingerprints._add_phrases(text, 0, len(text), seen)
        return seen

    shared = len(phrases(a) & phrases(mixed)) / len(phrases(a) | phrases(mixed))
    assert abs(phrase_fingerprints.likeness(*map(phrase_fingerprints.fingerprint, (a, mixed))) - shared) < 0.15


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i % 50 if i < 200 else i}", None, None, 0) for i in range(1003)]
    rows += [(i, "the same text everywhere", None, None, 0) for i in range(2000, 2400)]  # more than a shard holds
    found = shard_balance.balance_shards(corpus(spark, rows), shards=10).collect()
    slots, texts = defaultdict(list), {r[0]: r[1] for r in rows}
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 10 and len(found) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    of = defaultdict(set)
    for r in found:
        of[texts[r["doc_id"]]].add(r["shard"])
    assert sum(len(of[f"text {i}"]) > 1 for i in range(50)) <= 2


def test_copies_go_to_any_shard_with_room(spark):
    """A group with a third of the rows fills some shards; pairs drawn to those find room in others."""
    rows = [(i, "the same text everywhere", None, None, 0) for i in range(2000)]
    rows += [(i, f"pair {i // 2}", None, None, 0) for i in range(2000, 6000)]
    of = defaultdict(set)
    texts = {r[0]: r[1] for r in rows}
    for r in shard_balance.balance_shards(corpus(spark, rows), shards=20).collect():
        of[texts[r["doc_id"]]].add(r["shard"])
    # What is left over is at most one odd place in each shard.
    assert sum(len(shards) > 1 for text, shards in of.items() if text.startswith("pair")) <= 10


def test_groups_that_fit_a_shard_stay_whole(spark):
    """Groups with 70 %, 90 % and all of a shard, among pairs and single texts."""
    rows = [(i, "a" if i < 70 else "b" if i < 160 else "c" if i < 260 else f"pair {i // 2}" if i < 600 else f"text {i}",
             None, None, 0) for i in range(1000)]
    of = defaultdict(set)
    for r in shard_balance.balance_shards(corpus(spark, rows), shards=10).collect():
        of[rows[r["doc_id"]][1]].add(r["shard"])
    assert [len(of[text]) for text in "abc"] == [1, 1, 1]


def test_room_is_shared_largest_first():
    assert shard_balance.share_room({2: 3, 5: 2}, [5, 4, 7]) == [(5, [1, 2], [0, 2]), (2, [1, 3], [2, 1])]
    assert shard_balance.share_room({4: 1}, [3, 3]) == []


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(1, 60)), None, ["a", "b", "c", None][min(3, int(rng.expovariate(1)))], 0)
            for i in range(3000)]
    found = source_mix.mix_sources(corpus(spark, rows)).collect()
    assert found and sorted(found) == sorted(source_mix.mix_sources(corpus(spark, rows)).collect())
    taken, targets, sizes = Counter(), {}, {}
    for r in found:
        taken[r["source"]] += r["taken"]
        targets[r["source"]], sizes[r["source"]] = r["target"], r["source_size"]
        assert r["taken"] <= 3 * r["size"]
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-3
    assert all(targets[s] <= 3 * sizes[s] and abs(taken[s] - targets[s]) < 0.05 * targets[s] + 60 for s in targets)


def test_targets_stop_at_the_most_copies():
    assert source_mix.target_sizes([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert source_mix.target_sizes([], []) == []


def test_fixed_forms_equal_plain_patterns():
    """Made-up identifiers, whole and broken."""
    rng = random.Random(6)
    parts = ["a@b.com", "x_@c.de_y@d.org", "@", "a@b", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111111111111112", "+1 (017) 555-7713", "+49-", "+", "12", ".", " ", "-", "é", "%", "++4912345678", "a@-.-"]
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(number):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        wanted = [(k, *m.span()) for k, (p, ok) in enumerate(plain) for m in re.finditer(p, text) if ok(m[0])]
        assert personal_data.base_spans(text) == wanted, text


def test_parts_of_an_address_may_have_any_number_of_zeros():
    """A made-up address; whole numbers of so many digits can't be read from text."""
    zeros = "0" * 5000
    assert personal_data.base_spans(f"{zeros}.1.1.{zeros}7") == [(1, 0, 10_006)]
    assert personal_data.base_spans(f"{zeros}256.1.1.1") == []


def test_each_kind_is_counted_by_itself(spark):
    """Made-up data: two addresses of machines before a mail address, so that no kind stands at its own place."""
    rows = [(1, "from 10.0.0.1 and 10.0.0.2 to a@b.org or +49 (30) 1234567", None, None, 0), (2, "at 10.0.0.3", None, None, 0),
            (3, "card 4111 1111 1111 1111", None, None, 0), (4, None, None, None, 0)]
    found = {r["doc_id"]: r[1:5] for r in personal_data.find_personal_data(corpus(spark, rows)).collect()}
    assert found == {1: (1, 2, 0, 1), 2: (0, 1, 0, 0), 3: (0, 0, 1, 0), 4: (0, 0, 0, 0)}


def test_contexts_reveal_other_identifiers(spark):
    """Made-up member numbers stand where e-mail addresses stand elsewhere."""
    rows = [(i, f"Hello there, please contact member: user{i}@mail.org about it", None, None, 0) for i in range(20)]
    rows += [(50, "Hello there, please contact member: AB-99812-77 about it", None, None, 0),
             (51, "The part number was AB-99812-78 as listed", None, None, 0)]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(corpus(spark, rows)).collect()}
    start = rows[20][1].index("AB-")
    assert found[50] == f"email:{start}:{start + 11}"
    assert found[51] == ""


def test_keys_and_words_behind_trusted_contexts(spark):
    """Made-up keys: with few digits, alone behind their context, at the start of a text, and one like a word."""
    rng = random.Random(8)
    key = lambda digits: "".join(rng.sample(rng.choices("0123456789", k=digits) + rng.choices("abcdefXYZ", k=32 - digits), 32))
    rows = [(i, f'we set token = "{key(9)}" here', None, None, 0) for i in range(8)]
    hidden = [('we set token = "', key(2)), ("nobody else wrote these words ", key(2)), ("", key(3)), ("key ", key(12)),
              ('we set token = "', "opensesame")]
    rows += [(50 + i, f"{before}{secret} here", None, None, 0) for i, (before, secret) in enumerate(hidden)]
    # Mail addresses and many plain words stand behind the same words: the plain ones are no personal data.
    rows += [(100 + i, f"you can write to {x} again", None, None, 0)
             for i, x in enumerate([f"user{i}@mail.org" for i in range(4)] + ["someone", "friends", "parents", "anybody"])]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(corpus(spark, rows)).collect()}
    for i, (before, secret) in enumerate(hidden):
        assert found[50 + i] == f"secret:{len(before)}:{len(before + secret)}"
    assert [found[100 + i] != "" for i in range(8)] == [True] * 4 + [False] * 4
