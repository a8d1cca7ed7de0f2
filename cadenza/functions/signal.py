"""Signal processing used inside the audio jobs' Python tasks (NumPy only).

* ``parse_wav``: 16-bit PCM RIFF/WAVE bytes to mono float samples.
* ``track_beats``: tempo and beat times by the method of D. Ellis, "Beat
  Tracking by Dynamic Programming", J. New Music Research 36(1), 2007:
  a spectral-flux onset envelope, a tempo from its autocorrelation weighted
  by a log-normal preference around 120 beats per minute, then dynamic
  programming over beat positions and a backtrace.
* ``band_energy_latent``: a small deterministic clip encoder (log energies
  in log-spaced frequency bands over equal time slices), the default for the
  clip-encoding job when no model is supplied.

These run per recording inside Arrow-batched tasks; Spark distributes the
recordings.
"""

from __future__ import annotations

import struct

import numpy as np

PCM = 1
EXTENSIBLE = 0xFFFE


class AudioDecodeError(ValueError):
    """The bytes are not a complete 16-bit PCM WAV file."""


def parse_wav(data: bytes | None, with_samples: bool = True) -> tuple[int, int, np.ndarray | None]:
    """Header rate, number of frames and (optionally) mono samples of a 16-bit PCM WAV file.

    Samples are the mean of each frame's channels divided by 32768, as
    float32.  Raises ``AudioDecodeError`` for anything else, including a data
    chunk cut short.
    """
    if data is None:
        raise AudioDecodeError("no content")
    if len(data) < 12 or data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        raise AudioDecodeError("not a RIFF/WAVE file")
    pos, fmt = 12, None
    while pos + 8 <= len(data):
        chunk_id = data[pos:pos + 4]
        size = int.from_bytes(data[pos + 4:pos + 8], "little")
        body = pos + 8
        if chunk_id == b"fmt ":
            if size < 16 or body + size > len(data):
                raise AudioDecodeError("truncated fmt chunk")
            audio_format, channels, rate, _, block_align, bits = struct.unpack("<HHIIHH", data[body:body + 16])
            if audio_format == EXTENSIBLE and size >= 26:
                audio_format = int.from_bytes(data[body + 24:body + 26], "little")
            fmt = (audio_format, channels, rate, bits)
        elif chunk_id == b"data":
            if fmt is None:
                raise AudioDecodeError("data chunk before fmt chunk")
            audio_format, channels, rate, bits = fmt
            if audio_format != PCM or bits != 16:
                raise AudioDecodeError(f"unsupported format {audio_format} with {bits} bits")
            if channels < 1 or rate < 1:
                raise AudioDecodeError("bad channel count or rate")
            if body + size > len(data):
                raise AudioDecodeError("truncated data chunk")
            frames = size // (2 * channels)
            if not with_samples:
                return rate, frames, None
            pcm = np.frombuffer(data, dtype="<i2", count=frames * channels, offset=body).reshape(frames, channels)
            mono = np.empty(frames, np.float32)
            for start in range(0, frames, 1 << 16):  # in parts, as double precision takes four times the memory of the file
                mono[start:start + (1 << 16)] = pcm[start:start + (1 << 16)].mean(axis=1, dtype=np.float64) / 32768.0
            return rate, frames, mono
        pos = body + size + (size & 1)
    raise AudioDecodeError("no data chunk")


def _frame_params(sr: int) -> tuple[int, int]:
    """Hop of about 10 ms and a window of about 32 ms rounded to a power of two."""
    hop = max(1, int(round(sr * 0.01)))
    n_fft = int(2 ** round(np.log2(max(16.0, sr * 0.032))))
    return hop, n_fft


def onset_envelope(y: np.ndarray, sr: int) -> tuple[np.ndarray, int]:
    """Half-wave rectified log-spectral flux per frame, and the hop in samples.

    Frame ``t`` is centred on sample ``t * hop``.
    """
    hop, n_fft = _frame_params(sr)
    y = np.asarray(y, dtype=np.float64)
    if y.size == 0:
        return np.zeros(0), hop
    pad = n_fft // 2
    yp = np.pad(y, (pad, pad))
    n_frames = 1 + (yp.size - n_fft) // hop
    if n_frames < 2:
        return np.zeros(max(n_frames, 0)), hop
    window = np.hanning(n_fft)
    env = np.zeros(n_frames)
    prev = None
    step = 2048
    for start in range(0, n_frames, step):
        stop = min(n_frames, start + step)
        idx = np.arange(n_fft)[None, :] + hop * np.arange(start, stop)[:, None]
        spec = np.log1p(1000.0 * np.abs(np.fft.rfft(yp[idx] * window, axis=1)))
        block = spec if prev is None else np.vstack([prev, spec])
        flux = np.maximum(0.0, np.diff(block, axis=0)).mean(axis=1)
        if prev is None:
            env[start + 1:stop] = flux
        else:
            env[start:stop] = flux
        prev = spec[-1:]
    return env, hop


def estimate_tempo(onset: np.ndarray, fps: float, start_bpm: float = 120.0, std_octaves: float = 1.0,
                   min_bpm: float = 30.0, max_bpm: float = 300.0) -> float | None:
    """Tempo in beats per minute from the onset autocorrelation with a log-normal prior."""
    n = onset.size
    if n < 4 or not np.any(onset > 0):
        return None
    o = onset - onset.mean()
    spec = np.fft.rfft(o, 2 * n)
    ac = np.fft.irfft(spec * np.conj(spec))[:n]
    lags = np.arange(1, n)
    bpm = 60.0 * fps / lags
    valid = (bpm >= min_bpm) & (bpm <= max_bpm)
    if not np.any(valid):
        return None
    prior = np.exp(-0.5 * (np.log2(bpm / start_bpm) / std_octaves) ** 2)
    score = np.where(valid, ac[1:] * prior, -np.inf)
    k = int(np.argmax(score))
    if not np.isfinite(score[k]) or score[k] <= 0:
        return None
    lag = float(lags[k])
    if 1 <= lags[k] < n - 1:
        y0, y1, y2 = ac[lags[k] - 1], ac[lags[k]], ac[lags[k] + 1]
        denom = y0 - 2 * y1 + y2
        if denom < 0:
            lag += float(np.clip(0.5 * (y0 - y2) / denom, -0.5, 0.5))
    return 60.0 * fps / lag


def dp_beats(onset: np.ndarray, period: float, tightness: float = 100.0) -> np.ndarray:
    """Beat frames maximising onset strength plus a penalty on deviations from ``period``."""
    n = onset.size
    if n == 0 or period <= 0:
        return np.zeros(0, dtype=np.int64)
    half = int(round(period))
    win = np.arange(-half, half + 1)
    local = np.convolve(onset, np.exp(-0.5 * (win * 32.0 / period) ** 2), mode="same")
    offsets = np.arange(-int(round(2 * period)), -int(round(period / 2)) + 1)
    offsets = offsets[offsets < 0]
    cost = -tightness * np.log(-offsets / period) ** 2
    cum = np.zeros(n)
    back = np.full(n, -1, dtype=np.int64)
    for t in range(n):
        prev = t + offsets
        ok = prev >= 0
        if np.any(ok):
            cand = cum[prev[ok]] + cost[ok]
            j = int(np.argmax(cand))
            cum[t] = local[t] + cand[j]
            back[t] = prev[ok][j]
        else:
            cum[t] = local[t]
    # The last beat is the best-scoring frame of the last beat interval; the others follow from it.
    beats = [n - 1 - int(np.argmax(cum[::-1][:max(1, half)]))]
    while back[beats[-1]] >= 0:
        beats.append(int(back[beats[-1]]))
    return sounding_beats(local, np.array(beats[::-1], dtype=np.int64))


def sounding_beats(strength: np.ndarray, beats: np.ndarray, least: float = 0.25) -> np.ndarray:
    """``beats`` from the first to the last with an onset: a beat counts as heard from ``least`` of the upper quartile on.

    The search lays beats at an even pace through silence before and after the music too.
    """
    heard = np.flatnonzero(strength[beats] >= least * np.quantile(strength[beats], 0.75)) if beats.size else beats
    return beats[heard[0]:heard[-1] + 1] if heard.size else beats[:0]


def frames_to_seconds(frames, sample_rate: int, hop: int = 512) -> np.ndarray:
    """The times at which frames of ``hop`` samples begin."""
    return np.asarray(frames) * hop / sample_rate


def track_beats(samples, sr: int) -> tuple[float | None, np.ndarray]:
    """Tempo (or None) and ascending beat times in seconds, each within the recording."""
    y = np.asarray(samples if samples is not None else [], dtype=np.float64)
    if y.size == 0 or sr <= 0:
        return None, np.zeros(0)
    onset, hop = onset_envelope(y, sr)
    if onset.size == 0 or not np.any(onset > 0):
        return None, np.zeros(0)
    onset = onset / onset.std()
    fps = sr / hop
    bpm = estimate_tempo(onset, fps)
    if bpm is None:
        return None, np.zeros(0)
    frames = dp_beats(onset, 60.0 * fps / bpm)
    duration = y.size / sr
    times = np.clip(frames_to_seconds(frames, sr, hop), 0.0, duration)
    return float(bpm), np.unique(times)


def band_energy_latent(samples, sr: int, bands: int = 64, slices: int = 4,
                       low_hz: float = 20.0) -> np.ndarray:
    """Log band energies of ``slices`` equal time slices, shape (bands, slices), row-major."""
    y = np.asarray(samples, dtype=np.float64)
    if y.size < slices or sr <= 0:
        raise ValueError("clip too short to encode")
    high = sr / 2.0
    edges = np.geomspace(low_hz, high, bands + 1)
    out = np.zeros((bands, slices), dtype=np.float64)
    for s, part in enumerate(np.array_split(y, slices)):
        power = np.abs(np.fft.rfft(part * np.hanning(part.size))) ** 2
        freqs = np.fft.rfftfreq(part.size, 1.0 / sr)
        which = np.clip(np.searchsorted(edges, freqs, side="right") - 1, 0, bands - 1)
        energy = np.bincount(which, weights=power, minlength=bands)[:bands]
        out[:, s] = np.log(1e-10 + energy)
    return out.astype(np.float32)
